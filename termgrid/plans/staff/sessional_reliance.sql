WITH classified AS (
    SELECT *, max(if(staff_class = 'core', semester, NULL)) OVER (PARTITION BY code) AS last_core_term
    FROM class_schedule JOIN {{staff_class}} USING (instructor, semester, code) WHERE schtype = 'Lecture'
), students AS (
    SELECT code, sum(n)::BIGINT AS students, sum(if(is_core, 0, n)) / nullif(sum(n), 0) AS sessional_share
    FROM (SELECT code, max(actual) AS n, bool_or(staff_class = 'core') AS is_core FROM classified GROUP BY code, semester, crn)
    GROUP BY code
)
SELECT subject, code, first(title ORDER BY semester DESC, title) AS title,
       count(DISTINCT (semester, title, instructor)) AS n_offerings, count(DISTINCT semester) AS n_terms, last_core_term,
       count(DISTINCT semester) FILTER (semester > coalesce(last_core_term, '')) AS terms_since, students, sessional_share
FROM classified JOIN students USING (code)
GROUP BY subject, code, last_core_term, students, sessional_share
