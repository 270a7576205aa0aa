SELECT weekday, strpos('MTWRF', weekday) AS day_number
FROM unnest(['M', 'T', 'W', 'R', 'F']) AS days(weekday)
WHERE weekday IN (SELECT weekday FROM class_schedule)
