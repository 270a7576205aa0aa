WITH kept AS (FROM {{usable_polls}} QUALIFY poll_id = max(poll_id) OVER (PARTITION BY semester, crn, polled_at)),
runs AS (
    SELECT semester, crn, capacity, actual, run, min(polled_at) AS valid_from, count(*) AS n_polls
    FROM (
        SELECT *, row_number() OVER (PARTITION BY semester, crn ORDER BY polled_at)
                      - row_number() OVER (PARTITION BY semester, crn, capacity, actual ORDER BY polled_at) AS run
        FROM kept
    )
    GROUP BY ALL
)
SELECT semester, crn, valid_from, lead(valid_from) OVER (PARTITION BY semester, crn ORDER BY valid_from) AS valid_to,
       capacity, actual, n_polls
FROM runs
