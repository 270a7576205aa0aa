WITH taught AS (FROM {{described_rows}} WHERE is_timed AND in_real_room AND is_named)
SELECT a.code AS code_a, b.code AS code_b, count(DISTINCT semester) AS n_terms, min(semester) AS first_term,
       max(semester) AS last_term
FROM taught AS a JOIN taught AS b USING (semester, room, weekday, start_minute, end_minute, instructor)
WHERE a.code < b.code
GROUP BY ALL
