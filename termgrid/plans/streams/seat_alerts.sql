SELECT poll_id, semester, crn, code, polled_at, if(is_full, 'filled', 'reopened') AS alert
FROM (SELECT *, actual >= capacity AND capacity > 0 AS is_full FROM {{usable_polls}})
QUALIFY is_full != lag(is_full, 1, false) OVER (PARTITION BY semester, crn ORDER BY polled_at, poll_id)
