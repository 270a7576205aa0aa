WITH states AS (
    FROM {{usable_polls}}, unnest([-42, -28, -14, 0, 14]) AS offsets(day_offset)
    WHERE regexp_full_match(semester, '\d{4}(0[1-9]|1[0-2])')
      AND epoch_us(polled_at) <= epoch_us(try_strptime(semester, '%Y%m') + to_days(day_offset))
    QUALIFY row_number() OVER (PARTITION BY semester, code, crn, day_offset ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT semester, code, day_offset, count(*) AS sections, sum(capacity)::BIGINT AS seats, sum(actual)::BIGINT AS taken
FROM states
GROUP BY ALL
