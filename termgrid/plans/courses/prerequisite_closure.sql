WITH RECURSIVE edges AS MATERIALIZED {{prerequisite_edges}},
paths(code, required_code, hops) USING KEY (code, required_code) AS (
    SELECT code, required_code, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.code, e.required_code, p.hops + 1
    FROM paths AS p JOIN edges AS e ON e.code = p.required_code
    ANTI JOIN recurring.paths AS known ON known.code = p.code AND known.required_code = e.required_code
)
FROM paths
