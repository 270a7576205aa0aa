WITH taught AS (
    SELECT DISTINCT code, instructor
    FROM {{described_rows}}
    WHERE semester >= '201109' AND (is_named OR instructor = '')
)
SELECT a.instructor AS x, b.instructor AS y, count(*) AS weight
FROM taught AS a JOIN taught AS b USING (code)
WHERE x < y
GROUP BY ALL
