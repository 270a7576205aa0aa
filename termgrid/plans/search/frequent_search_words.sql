SELECT word, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, unnest(regexp_extract_all(lower(keywords), '[a-z0-9]+')) AS word FROM search_requests)
GROUP BY word
HAVING 100 * requests >= (SELECT count(DISTINCT request_id) FROM search_requests WHERE keywords IS NOT NULL)
