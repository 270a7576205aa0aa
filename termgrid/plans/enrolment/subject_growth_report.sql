WITH courses AS (SELECT *, split_part(code, ' ', 1) AS subject FROM {{course_enrolment}})
SELECT subject, 'first_year' AS metric, semester AS period, actual AS amount
FROM courses SEMI JOIN entry_courses USING (subject, code)
UNION ALL
SELECT subject, 'total_in_lectures', calendar_year, sum(actual)::BIGINT FROM courses GROUP BY ALL
UNION ALL
SELECT subject, 'lab_or_tutorial', left(semester, 4), count(*)
FROM {{described_rows}}
WHERE semester >= '2015' AND right(code, 1) IN ('U', 'u') AND schtype != 'Lecture' AND code < subject || ' 3'
GROUP BY ALL
