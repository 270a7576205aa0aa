SELECT academic_year, count(*) FILTER (schtype ILIKE '%lab%') AS labs, count(DISTINCT code) AS courses,
       sum(actual)::BIGINT AS students
FROM {{roster_teaching}}
GROUP BY ALL
