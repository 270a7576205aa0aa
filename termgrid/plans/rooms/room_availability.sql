WITH cells AS (
    SELECT semester, room, campus, weekday, i::INT AS i
    FROM (SELECT DISTINCT semester FROM class_schedule), {{room_profile}}, {{bookable_days}}, range(24) AS slots(i)
)
SELECT cells.*, code
FROM cells LEFT JOIN {{slot_occupancy}} USING (semester, room, weekday, i)
