SELECT request_id, code, (row_number() OVER (PARTITION BY request_id ORDER BY code))::INT AS place
FROM (
    SELECT DISTINCT request_id, code
    FROM {{search_word_tests}}
    WHERE has_required AND (len(has_alternative) = 0 OR list_contains(has_alternative, true))
)
QUALIFY place <= 100
