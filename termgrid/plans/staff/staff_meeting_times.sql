WITH named AS (FROM {{described_rows}} WHERE is_named),
hours AS (SELECT weekday, i::INT AS i FROM unnest(['M', 'T', 'W', 'R', 'F']) AS days(weekday), range(23) AS slots(i)),
teaching AS (
    SELECT DISTINCT semester, instructor, weekday, i, true AS is_busy
    FROM named JOIN hours USING (weekday)
    WHERE 510 + 30 * i > start_minute AND 480 + 30 * i < end_minute
       OR 540 + 30 * i > start_minute AND 510 + 30 * i < end_minute
), counted AS (
    SELECT semester, subject, weekday, i, count(is_busy) AS busy, count(*) AS staff
    FROM (FROM (SELECT DISTINCT semester, subject, instructor FROM named), hours)
    LEFT JOIN teaching USING (semester, instructor, weekday, i)
    GROUP BY ALL
)
SELECT semester, subject,
       (row_number() OVER (PARTITION BY semester, subject ORDER BY busy, strpos('MTWRF', weekday), i))::INT AS place,
       weekday, i, busy, staff
FROM counted
QUALIFY place <= 3
