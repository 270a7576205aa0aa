SELECT count(DISTINCT person) AS instructors FROM (SELECT unnest([x, y]) AS person FROM {{instructor_edges}})
