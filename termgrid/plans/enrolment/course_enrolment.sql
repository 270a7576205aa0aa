SELECT calendar_year, semester, code, min(title) AS title, sum(actual)::BIGINT AS actual
FROM {{section_enrolment}}
GROUP BY ALL
