SELECT semester,
       semester IN {{standard_terms}} AS is_standard,
       (SELECT count(*) FROM class_schedule AS s WHERE s.semester = t.semester) AS stored_rows,
       (SELECT count(DISTINCT crn) FROM class_schedule AS s WHERE s.semester = t.semester) AS stored_sections,
       (SELECT count(DISTINCT fetched_at) FROM listing_pages AS p WHERE p.semester = t.semester) AS crawls,
       (SELECT max(fetched_at) FROM listing_pages AS p WHERE p.semester = t.semester) AS latest_crawl
FROM ({{standard_terms}} UNION SELECT semester FROM class_schedule UNION SELECT semester FROM listing_pages) AS t
