WITH avoided AS (
    SELECT weekday, i FROM {{slot_occupancy}} WHERE semester = '201609' AND code IN ('CSCI 3030U', 'CHEM 1010U')
), usable AS (
    SELECT * FROM {{free_slots}} ANTI JOIN avoided USING (weekday, i)
    WHERE semester = '201609' AND flex >= 3 AND capacity >= 40 AND 480 + 30 * i >= 9 * 60 AND 510 + 30 * i <= 18 * 60
)
SELECT semester, weekday, room, campus, flex, capacity, i, i + 2 AS j,
       printf('%02d:%02d', 8 + i // 2, i % 2 * 30) AS start_time,
       printf('%02d:%02d', 8 + (i + 3) // 2, (i + 3) % 2 * 30) AS end_time
FROM usable
QUALIFY lead(i, 2) OVER (PARTITION BY room, campus, weekday ORDER BY i) = i + 2
