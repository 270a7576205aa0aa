WITH sections AS (
    SELECT left(semester, 4) AS calendar_year, split_part(code, ' ', 1) AS subject, min(schtype) AS schtype,
           max(capacity) AS capacity, max(actual) AS actual
    FROM class_schedule
    GROUP BY semester, code, crn
)
SELECT (3 - grouping(calendar_year) - grouping(subject) - grouping(schtype))::INT AS depth,
       calendar_year, subject, schtype, count(*) AS sections, sum(capacity)::BIGINT AS seats,
       sum(actual)::BIGINT AS taken, count(*) FILTER (actual >= capacity AND capacity > 0) AS full_sections,
       taken / nullif(seats, 0) AS fill_rate
FROM sections
GROUP BY ROLLUP (calendar_year, subject, schtype)
HAVING count(*) > 0
