WITH sections AS (
    SELECT room, max(capacity) AS capacity, max(actual) AS actual
    FROM {{described_rows}} WHERE in_real_room GROUP BY room, semester, crn
)
SELECT room, CASE WHEN building IS NULL THEN 'unlisted' WHEN count(actual) = 0 THEN 'unused' ELSE 'used' END AS status,
       seats, max(capacity) AS inferred_seats, count(actual) AS n_sections,
       if(seats IS NULL, NULL, count(*) FILTER (capacity > seats)) AS oversold,
       if(seats IS NULL, NULL, count(*) FILTER (actual > seats)) AS overcrowded,
       if(seats > 0, avg(actual) / seats, NULL) AS seat_fill
FROM room_inventory FULL JOIN sections USING (room)
GROUP BY room, building, seats
