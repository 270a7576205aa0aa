SELECT (row_number() OVER (ORDER BY strpos('MTWRF', weekday), i, room, campus))::INT AS place,
       semester, weekday, i, room, campus, flex, capacity
FROM {{free_slots}}
WHERE semester = '201609'
QUALIFY place <= 5000
