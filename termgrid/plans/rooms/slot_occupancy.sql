SELECT code, room, weekday, i::INT AS i, semester
FROM {{described_rows}}, range(24) AS slots(i)
WHERE 510 + 30 * i > start_minute AND 480 + 30 * i < end_minute
