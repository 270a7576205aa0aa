-- Timetable rows with the derived values that the other statements share.
SELECT *,
       60 * starthour + startmin AS start_minute,
       60 * endhour + endmin AS end_minute,
       coalesce(start_minute < end_minute, false) AS is_timed,
       room NOT IN ('', 'TBA') AND room NOT ILIKE 'virtual%' AS in_real_room,
       instructor NOT IN ('', 'TBA') AND left(instructor, 2) NOT IN ('X ', 'x ') AS is_named,
       split_part(code, ' ', 1) AS subject,
       nullif(regexp_extract(code, '(?s)^[^ ]* .'), '') AS cohort,
       if(regexp_full_match(datestart, '[A-Z][a-z]{2} \d\d, \d{4}'), try_strptime(datestart, '%b %d, %Y')::DATE, NULL)
           AS first_date,
       if(regexp_full_match(dateend, '[A-Z][a-z]{2} \d\d, \d{4}'), try_strptime(dateend, '%b %d, %Y')::DATE, NULL)
           AS last_date
FROM class_schedule
