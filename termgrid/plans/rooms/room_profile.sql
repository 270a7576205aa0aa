SELECT room, campus, count(DISTINCT left(code, 4)) AS flex, max(capacity) AS capacity,
       coalesce(nullif(regexp_extract(room, '[\s\pZ]([^\s\pZ]+[0-9])$', 1), ''), room) AS room_short
FROM class_schedule
WHERE campus ILIKE '%north%' AND room NOT ILIKE 'virtual%' AND room != 'TBA'
GROUP BY room, campus
