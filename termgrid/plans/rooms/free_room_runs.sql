SELECT semester, room, campus, weekday, min(i) AS i, max(i) AS j, (30 * count(*))::INT AS minutes
FROM (
    SELECT *, i - row_number() OVER (PARTITION BY semester, room, campus, weekday ORDER BY i) AS run FROM {{free_slots}}
)
GROUP BY semester, room, campus, weekday, run
