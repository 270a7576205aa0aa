-- Lecture enrolment per course and six-digit term.
SELECT semester, code, try_cast(left(semester, 4) AS INT) AS year, right(semester, 2) AS term_month,
       sum(actual)::BIGINT AS enrolment
FROM (SELECT semester, code, crn, max(actual) AS actual FROM class_schedule WHERE schtype = 'Lecture' GROUP BY ALL)
WHERE regexp_full_match(semester, '\d{6}')
GROUP BY ALL
