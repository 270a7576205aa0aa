WITH taught AS (FROM {{described_rows}} WHERE is_named AND regexp_full_match(semester, '\d{4}0[19]')),
runs AS (
    SELECT instructor, run, count(DISTINCT semester) AS length
    FROM (
        SELECT *, 2 * left(semester, 4)::INT + (semester LIKE '%9')::INT
                      - dense_rank() OVER (PARTITION BY instructor ORDER BY semester) AS run
        FROM taught
    )
    GROUP BY ALL
), subjects AS (SELECT instructor, subject, count(DISTINCT (semester, crn)) AS sections FROM taught GROUP BY ALL)
SELECT instructor, min(semester) AS first_term, max(semester) AS last_term, count(DISTINCT semester) AS n_terms,
       count(DISTINCT code) AS n_courses,
       (SELECT max(length) FROM runs WHERE runs.instructor = t.instructor) AS longest_run,
       (SELECT first(s.subject ORDER BY sections DESC, s.subject) FROM subjects AS s WHERE s.instructor = t.instructor)
           AS main_subject
FROM taught AS t
GROUP BY instructor
