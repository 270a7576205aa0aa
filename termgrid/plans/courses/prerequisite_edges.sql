SELECT DISTINCT code, required_code, semester AS as_of_term,
       (SELECT max(s.semester) FROM class_schedule AS s WHERE s.code = required_code) AS required_last_offered
FROM (
    SELECT code, semester, unnest(regexp_extract_all(prereq, '[A-Z]+ [0-9]{4}U')) AS required_code
    FROM (FROM class_schedule QUALIFY semester = max(semester) OVER (PARTITION BY code))
)
