WITH cells AS (
    SELECT room, campus, DATE '2021-10-18' + day::INT AS class_date, 'MTWRF'[day + 1] AS weekday, i::INT AS i
    FROM {{room_profile}}, range(5) AS days(day), range(24) AS slots(i)
), judged AS (
    SELECT *, NOT EXISTS (
        FROM {{described_rows}} AS r
        WHERE r.semester = '202109' AND r.room = cells.room AND r.weekday = cells.weekday
          AND 510 + 30 * i > start_minute AND 480 + 30 * i < end_minute
          AND (first_date IS NULL OR last_date IS NULL OR class_date BETWEEN first_date AND last_date)
    ) AS is_free
    FROM cells
)
SELECT room, campus, class_date, coalesce(list(i ORDER BY i) FILTER (is_free), []) AS free_slots
FROM judged
GROUP BY ALL
