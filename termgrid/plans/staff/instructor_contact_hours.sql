WITH minutes AS (
    SELECT semester, instructor, weekday, crn, unnest(range(start_minute, end_minute)) AS minute,
           max(end_minute) OVER day - min(start_minute) OVER day AS span
    FROM {{described_rows}}
    WHERE is_timed AND is_named AND weekday IN ('M', 'T', 'W', 'R', 'F', 'S', 'U')
    WINDOW day AS (PARTITION BY semester, instructor, weekday)
)
SELECT semester, instructor, count(DISTINCT (weekday, minute)) AS weekly_minutes,
       count(DISTINCT weekday)::INT AS teaching_days, count(DISTINCT crn) AS sections, max(span) AS longest_day_minutes
FROM minutes
GROUP BY ALL
