WITH RECURSIVE closure AS MATERIALIZED {{prerequisite_closure}},
circular AS (SELECT code FROM closure WHERE code = required_code),
judged AS (
    SELECT DISTINCT code,
           CASE WHEN code IN (FROM circular) THEN 'on_cycle'
                WHEN code IN (SELECT code FROM closure WHERE required_code IN (FROM circular)) THEN 'behind_cycle'
                ELSE 'ok' END AS status
    FROM class_schedule
), chains(code, reached, steps) AS (
    SELECT code, code, 0 FROM judged WHERE status = 'ok'
    UNION
    SELECT c.code, e.required_code, steps + 1 FROM chains AS c JOIN closure AS e ON e.code = reached AND hops = 1
)
SELECT code, status, max(steps) AS depth FROM judged LEFT JOIN chains USING (code) GROUP BY ALL
