SELECT academic_year, lastname, firstname, schtype, sum(actual)::BIGINT AS students
FROM {{roster_teaching}}
GROUP BY ALL
