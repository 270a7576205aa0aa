-- Every window of every valid request, before the limit on the size of a reply.
WITH requests AS (
    FROM {{parsed_room_requests}} JOIN (SELECT DISTINCT * FROM room_requests) USING (request_id) WHERE status = 'ok'
), avoided AS (
    SELECT DISTINCT request_id, weekday, i
    FROM (SELECT request_id, semester, unnest(avoid_codes) AS code FROM requests)
    JOIN {{slot_occupancy}} USING (semester, code)
), considered AS MATERIALIZED (
    SELECT request_id, semester, slots, weekdays, after_minute, before_minute, p.room, p.campus
    FROM requests AS r, {{room_profile}} AS p
    WHERE p.flex >= min_flex AND p.capacity >= min_capacity
      AND p.room ILIKE '%' || coalesce(r.room, '') || '%' AND p.campus ILIKE '%' || coalesce(r.campus, '') || '%'
), usable AS (
    FROM considered JOIN {{free_slots}} USING (semester, room, campus) ANTI JOIN avoided USING (request_id, weekday, i)
    WHERE (coalesce(weekdays, '') = '' OR contains(upper(weekdays), weekday))
      AND coalesce(480 + 30 * i >= after_minute, true) AND coalesce(510 + 30 * i <= before_minute, true)
)
SELECT request_id, weekday, room, campus, flex, capacity, i, (i + slots - 1)::INT AS j
FROM usable
QUALIFY lead(i, slots - 1) OVER (PARTITION BY request_id, room, campus, weekday ORDER BY i) = i + slots - 1
