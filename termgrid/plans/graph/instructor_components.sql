WITH RECURSIVE links AS MATERIALIZED {{instructor_neighbours}},
reached(instructor, origin) AS (
    SELECT DISTINCT instructor, instructor
    FROM {{described_rows}}
    WHERE semester >= '201109' AND is_named
      AND instructor NOT IN (SELECT instructor FROM links WHERE neighbour < instructor)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (instructor) WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT instructor, min(origin) AS component FROM reached GROUP BY ALL)
