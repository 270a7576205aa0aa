SELECT s.* REPLACE (coalesce(p.capacity, s.capacity) AS capacity, coalesce(p.actual, s.actual) AS actual), polled_at
FROM class_schedule AS s LEFT JOIN {{latest_seats}} AS p USING (semester, crn)
