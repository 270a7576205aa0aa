WITH booked AS (FROM {{described_rows}} WHERE is_timed AND in_real_room)
SELECT semester, room, weekday, a.crn AS crn_a, b.crn AS crn_b,
       max(least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute)) AS overlap_minutes
FROM booked AS a JOIN booked AS b USING (semester, room, weekday)
WHERE a.crn < b.crn AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
  AND (list_count([a.first_date, a.last_date, b.first_date, b.last_date]) < 4
       OR a.first_date <= b.last_date AND b.first_date <= a.last_date)
GROUP BY ALL
