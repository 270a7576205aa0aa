WITH hits AS (
    FROM (
        SELECT DISTINCT request_id, semester, code
        FROM {{search_word_tests}}
        WHERE has_required AND coalesce(has_alternative[1], true) OR list_contains(has_alternative[2:], true)
    )
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY code) <= 100
), meetings AS (
    SELECT DISTINCT semester, code, title, weekday, starthour, startmin, endhour, endmin, instructor, room, schtype,
           prereq, coreq
    FROM class_schedule
), found AS (
    SELECT request_id, list(DISTINCT code ORDER BY code) AS listed, count(*) AS n
    FROM hits JOIN meetings USING (semester, code)
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN coalesce(semester, '') = '' THEN 'missing_semester'
            WHEN coalesce(keywords, '') = '' THEN 'missing_keywords' ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(listed, []), NULL) AS codes,
       if(status = 'ok', coalesce(n, 0), NULL) AS n_meetings
FROM (SELECT DISTINCT * FROM search_requests) LEFT JOIN found USING (request_id)
