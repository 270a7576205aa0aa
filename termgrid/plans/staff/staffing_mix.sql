SELECT subject, semester, staff_class, count(DISTINCT code) AS courses FROM {{staff_class}} GROUP BY ALL
