WITH booked AS (FROM {{described_rows}} WHERE in_real_room),
rooms AS (SELECT room, max(capacity) AS size, regexp_replace(room, ' [^ ]*$', '') AS building FROM booked GROUP BY ALL),
full_meetings AS (
    SELECT DISTINCT semester, crn, room, weekday, start_minute, end_minute
    FROM booked WHERE is_timed AND actual >= capacity AND capacity > 0
), best AS (
    SELECT m.*, other.room AS new_room, other.size AS new_size
    FROM full_meetings AS m
    JOIN rooms AS own USING (room)
    JOIN rooms AS other ON other.building = own.building AND other.size > own.size
    WHERE NOT EXISTS (
        FROM booked AS b
        WHERE b.is_timed AND b.room = other.room AND b.semester = m.semester AND b.weekday = m.weekday
          AND b.start_minute < m.end_minute AND m.start_minute < b.end_minute
    )
    QUALIFY row_number() OVER (PARTITION BY m ORDER BY other.size, other.room) = 1
)
FROM full_meetings LEFT JOIN best USING (semester, crn, room, weekday, start_minute, end_minute)
