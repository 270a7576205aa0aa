WITH busy AS (
    SELECT semester, room, count(DISTINCT (weekday, i)) AS n
    FROM {{slot_occupancy}} JOIN {{bookable_days}} USING (weekday)
    GROUP BY ALL
)
SELECT semester, room, campus, coalesce(n, 0) AS busy_slots,
       busy_slots / (SELECT nullif(24 * count(*), 0) FROM {{bookable_days}}) AS utilisation
FROM (FROM (SELECT DISTINCT semester FROM class_schedule), {{room_profile}}) LEFT JOIN busy USING (semester, room)
