WITH calendar AS (
    SELECT DISTINCT semester, crn, day::DATE AS class_date, start_minute, end_minute, room
    FROM (SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS day FROM {{described_rows}})
    WHERE is_timed AND weekday = 'MTWRFSU'[isodow(day)]
)
SELECT semester, crn, count(*) AS n_classes, min(class_date) AS first_class, max(class_date) AS last_class,
       sum(end_minute - start_minute)::BIGINT AS minutes
FROM calendar
GROUP BY ALL
