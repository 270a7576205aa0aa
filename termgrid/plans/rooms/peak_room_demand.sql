WITH minutes AS (
    SELECT semester, campus, weekday, minute, count(DISTINCT room) AS in_use
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS minute FROM {{described_rows}})
    WHERE in_real_room AND campus IS NOT NULL
    GROUP BY ALL
)
SELECT semester, campus, weekday, in_use AS peak_rooms, min(minute)::INT AS first_peak_minute,
       count(*)::INT AS peak_minutes
FROM (FROM minutes QUALIFY in_use = max(in_use) OVER (PARTITION BY semester, campus, weekday))
GROUP BY ALL
