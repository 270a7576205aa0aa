WITH found AS (
    SELECT DISTINCT code
    FROM {{search_text}} AS texts(semester, code, title, text)
    WHERE semester = '201609'
      AND (text ILIKE '%lab%' AND text ILIKE '%hall%' AND text ILIKE '%csci%'
           OR text ILIKE '%systems%' OR text ILIKE '%theory%')
    ORDER BY code
    LIMIT 100
)
SELECT DISTINCT printf('%s%d:%d:%d:%d', weekday, starthour, startmin, endhour, endmin) AS slot_id,
       code, title, weekday, starthour, startmin, endhour, endmin, instructor, room, schtype, prereq, coreq,
       coalesce(list_position(['M', 'T', 'W', 'R', 'F'], weekday), 6) AS weekday_o,
       printf('%02d:%02d', starthour, startmin) AS start_time,
       printf('%02d:%02d', endhour, endmin) AS end_time
FROM class_schedule SEMI JOIN found USING (code)
WHERE semester = '201609'
