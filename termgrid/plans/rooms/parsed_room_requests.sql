WITH typed AS (
    SELECT DISTINCT request_id, semester, avoid,
           trim(coalesce(duration, '1'), ' ') AS hours,
           trim(coalesce(flex, '1'), ' ') AS flex,
           trim(coalesce(cap, '1'), ' ') AS cap,
           nullif(after_time, '') AS after_time,
           nullif(before_time, '') AS before_time
    FROM room_requests
), judged AS (
    SELECT request_id,
           CASE WHEN coalesce(semester, '') = '' THEN 'missing_semester'
                WHEN regexp_full_match(hours, '\d*\.?\d*') AND regexp_matches(hours, '[1-9]')
                 AND regexp_full_match(flex, '\d{1,9}') AND regexp_full_match(cap, '\d{1,9}')
                 AND regexp_full_match(coalesce(after_time, '0:0'), '\d\d?:\d\d?')
                 AND regexp_full_match(coalesce(before_time, '0:0'), '\d\d?:\d\d?') THEN 'ok'
                ELSE 'invalid' END AS status
    FROM typed
), arguments AS (
    SELECT request_id, 'ok' AS status,
           ceil(2 * try_cast(hours AS DECIMAL(30, 15)))::BIGINT AS slots,
           floor(2 * try_cast(hours AS DECIMAL(30, 15)))::BIGINT AS slots_down,
           try_cast(flex AS INT) AS min_flex,
           try_cast(cap AS INT) AS min_capacity,
           try(60 * split_part(after_time, ':', 1)::INT + split_part(after_time, ':', 2)::INT) AS after_minute,
           try(60 * split_part(before_time, ':', 1)::INT + split_part(before_time, ':', 2)::INT) AS before_minute,
           list_sort(list_distinct([
               regexp_replace(item, '(?s)^\s*([A-Z]+)\s*(\d+).*', '\1 \2U')
               FOR item IN string_split(upper(coalesce(avoid, '')), ',') IF regexp_matches(item, '^\s*[A-Z]+\s*\d')
           ])) AS avoid_codes
    FROM typed
)
FROM judged LEFT JOIN arguments USING (request_id, status)
