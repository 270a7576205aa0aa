SELECT academic_year, faculty, count(DISTINCT (lastname, firstname)) AS people, count(*) AS assignments,
       sum(actual)::BIGINT AS students, students / people AS students_per_person
FROM (
    SELECT academic_year, faculty, lastname, firstname, semester, code, crn, max(actual) AS actual
    FROM {{roster_teaching}}
    GROUP BY ALL
)
GROUP BY academic_year, faculty
