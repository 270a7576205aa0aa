WITH pairs AS (
    SELECT DISTINCT *
    FROM (
        SELECT semester, code, unnest(regexp_extract_all(coreq, '[A-Z]+ [0-9]{4}U')) AS coreq_code FROM class_schedule
    )
    WHERE coreq_code != code
), lectures AS (FROM {{described_rows}} WHERE is_timed AND schtype = 'Lecture'),
section_pairs AS (
    SELECT p.*, a.crn, b.crn,
           bool_or(a.weekday = b.weekday AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute) AS clashes
    FROM pairs AS p
    JOIN lectures AS a ON a.semester = p.semester AND a.code = p.code
    JOIN lectures AS b ON b.semester = p.semester AND b.code = p.coreq_code
    GROUP BY ALL
)
SELECT semester, code, coreq_code,
       CASE WHEN NOT EXISTS (FROM class_schedule AS s WHERE s.semester = p.semester AND s.code = p.coreq_code)
                THEN 'not_offered'
            WHEN always THEN 'clash' ELSE 'ok' END AS verdict
FROM pairs AS p
LEFT JOIN (SELECT semester, code, coreq_code, bool_and(clashes) AS always FROM section_pairs GROUP BY ALL)
    USING (semester, code, coreq_code)
