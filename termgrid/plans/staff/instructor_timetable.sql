SELECT instructor, semester, code, weekday,
       coalesce(list_position(['M', 'T', 'W', 'R', 'F'], weekday), 10) AS weekday_o,
       format('{:02d}:{:02d}', starthour, startmin) AS start_time,
       format('{:02d}:{:02d}', endhour, endmin) AS end_time,
       room, actual, capacity
FROM class_schedule
WHERE NOT contains(lower(instructor), 'tba')
