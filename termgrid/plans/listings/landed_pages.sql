SELECT DISTINCT page_id, semester, html, strlen(html) AS n_bytes
FROM listing_pages
WHERE html != '' AND semester IN {{standard_terms}}
