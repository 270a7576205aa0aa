SELECT semester, room, campus, flex, capacity, weekday, i
FROM {{room_availability}} JOIN {{room_profile}} USING (room, campus)
WHERE code IS NULL
