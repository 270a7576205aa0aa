WITH overbooked AS (
    SELECT semester, instructor, weekday, minute, count(DISTINCT room) AS rooms
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS minute FROM {{described_rows}})
    WHERE in_real_room AND is_named
    GROUP BY ALL
    HAVING rooms > 1
)
SELECT semester, instructor, weekday, min(minute)::INT AS start_minute, (max(minute) + 1)::INT AS end_minute,
       max(rooms) AS max_rooms
FROM (
    SELECT *, minute - row_number() OVER (PARTITION BY semester, instructor, weekday ORDER BY minute) AS run
    FROM overbooked
)
GROUP BY semester, instructor, weekday, run
