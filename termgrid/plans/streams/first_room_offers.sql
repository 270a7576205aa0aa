SELECT request_id, status, total, weekday, start_time, room, campus
FROM {{room_request_replies}} LEFT JOIN (FROM {{room_request_windows}} WHERE place = 1) USING (request_id)
