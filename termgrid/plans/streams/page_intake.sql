WITH crawls AS (
    SELECT semester, fetched_at, count(*) AS deliveries, count(DISTINCT page_id) AS n_pages,
           count(DISTINCT page_id) FILTER (coalesce(html, '') = '') AS empty_pages,
           coalesce(sum(strlen(html)) FILTER (delivery = 1), 0)::BIGINT AS n_bytes,
           min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS delivery FROM listing_pages)
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM crawls AS newer
    WHERE newer.semester = c.semester AND newer.fetched_at > c.fetched_at AND newer.first_landed < c.first_landed
) AS arrived_stale
FROM crawls AS c
