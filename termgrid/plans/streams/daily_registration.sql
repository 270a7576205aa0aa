SELECT make_timestamp(epoch_us(polled_at))::DATE AS poll_date, semester, split_part(code, ' ', 1) AS subject,
       count(*) AS polls,
       count(*) FILTER (capacity IS NULL OR actual IS NULL) AS failed_polls,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(polled_at) > 86400000000) AS late_polls,
       count(DISTINCT crn) AS sections,
       count(DISTINCT crn) FILTER (actual >= capacity AND capacity > 0) AS full_sections
FROM (SELECT DISTINCT * FROM seat_polls)
GROUP BY ALL
