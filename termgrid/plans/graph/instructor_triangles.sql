WITH links AS MATERIALIZED {{instructor_neighbours}},
closed AS (
    SELECT a.instructor, count(*) AS n
    FROM links AS a
    JOIN links AS b ON a.instructor = b.instructor AND a.neighbour < b.neighbour
    JOIN links AS c ON c.instructor = a.neighbour AND c.neighbour = b.neighbour
    GROUP BY ALL
)
SELECT instructor, degree, coalesce(n, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM (SELECT instructor, count(*) AS degree FROM links GROUP BY ALL) LEFT JOIN closed USING (instructor)
