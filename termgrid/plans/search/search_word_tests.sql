-- For every valid search and every row of its term: which of the search's words the row's text contains.
WITH searches AS (
    SELECT DISTINCT request_id, semester, regexp_extract_all(lower(keywords), '[a-z0-9+]+') AS words
    FROM search_requests
    WHERE semester != '' AND keywords != ''
), texts AS (
    SELECT DISTINCT semester, code, lower(search_text) AS text FROM {{search_text}}
)
SELECT request_id, semester, code,
       NOT list_contains([contains(text, word[2:]) FOR word IN words IF word[1] = '+'], false) AS has_required,
       [contains(text, word) FOR word IN words IF word[1] != '+'] AS has_alternative
FROM searches JOIN texts USING (semester)
