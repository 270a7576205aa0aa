SELECT DISTINCT page_id, semester, fetched_at, landed_at, html
FROM listing_pages
WHERE html != '' AND semester IN {{standard_terms}}
