SELECT semester, crn, code, poll_id, polled_at, capacity, actual, greatest(capacity - actual, 0) AS open_seats
FROM {{usable_polls}}
QUALIFY row_number() OVER (PARTITION BY semester, crn ORDER BY polled_at DESC, poll_id DESC) = 1
