SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY strpos('MTWRF', weekday), i, room, campus))::INT AS place,
       weekday, room, campus, flex, capacity, i, j,
       printf('%02d:%02d', 8 + i // 2, i % 2 * 30) AS start_time,
       printf('%02d:%02d', 8 + (j + 1) // 2, (j + 1) % 2 * 30) AS end_time
FROM {{all_request_windows}}
QUALIFY count(*) OVER (PARTITION BY request_id) <= 1000
