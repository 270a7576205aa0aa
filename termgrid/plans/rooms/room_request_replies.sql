SELECT request_id, if(n > 1000, 'too_many', p.status) AS status, if(p.status = 'ok', coalesce(n, 0), NULL) AS total
FROM {{parsed_room_requests}} AS p
LEFT JOIN (SELECT request_id, count(*) AS n FROM {{all_request_windows}} GROUP BY ALL) USING (request_id)
