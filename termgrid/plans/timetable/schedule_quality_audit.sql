SELECT semester,
       count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM class_schedule) AS d WHERE d.semester = r.semester)
           AS repeated_rows,
       count(*) FILTER (start_minute IS NULL OR end_minute IS NULL) AS no_time,
       count(*) FILTER (end_minute <= start_minute) AS bad_time,
       count(*) FILTER (weekday NOT IN ('M', 'T', 'W', 'R', 'F', 'S', 'U')) AS bad_weekday,
       count(*) FILTER (first_date IS NULL OR last_date IS NULL OR last_date < first_date) AS bad_dates,
       count(*) FILTER (campus IS NULL) AS no_campus,
       count(DISTINCT crn) FILTER (variants > 1) AS split_sections
FROM (
    SELECT *, count(DISTINCT (code, capacity, actual)) OVER (PARTITION BY semester, crn) AS variants
    FROM {{described_rows}}
) AS r
GROUP BY semester
