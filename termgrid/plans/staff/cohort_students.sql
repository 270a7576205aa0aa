WITH taught AS (
    SELECT subject, instructor, semester, crn, max(actual) AS students
    FROM {{described_rows}} AS r
    WHERE EXISTS (
        FROM staff_patterns AS p WHERE p.subject = r.subject AND staff_list = 'cohort' AND instructor ILIKE name_pattern
    )
    GROUP BY ALL
)
SELECT subject, left(semester, 4) AS calendar_year, sum(students)::BIGINT AS undergrads FROM taught GROUP BY ALL
