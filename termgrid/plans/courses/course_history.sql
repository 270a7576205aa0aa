WITH titles AS (
    SELECT code, semester, first(title ORDER BY sections DESC, title) AS title
    FROM (SELECT code, semester, title, count(DISTINCT crn) AS sections FROM class_schedule GROUP BY ALL)
    GROUP BY ALL
), rules AS (
    SELECT code, semester, first(prereq ORDER BY prereq IS NULL, sections DESC, prereq) AS prereq
    FROM (SELECT code, semester, prereq, count(DISTINCT crn) AS sections FROM class_schedule GROUP BY ALL)
    GROUP BY ALL
), changes AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER terms OR prereq IS DISTINCT FROM lag(prereq) OVER terms AS changed
    FROM titles JOIN rules USING (code, semester)
    WINDOW terms AS (PARTITION BY code ORDER BY semester)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY code ORDER BY semester))::INT AS version,
           semester = max(semester) OVER (PARTITION BY code) AS is_last
    FROM changes
)
SELECT code, version, title, prereq, min(semester) AS first_term, max(semester) AS last_term, count(*) AS n_terms,
       bool_or(is_last) AS is_current
FROM numbered
GROUP BY ALL
