-- The links between named instructors, in both directions.
SELECT unnest([x, y]) AS instructor, unnest([y, x]) AS neighbour, weight FROM {{instructor_edges}} WHERE x != ''
