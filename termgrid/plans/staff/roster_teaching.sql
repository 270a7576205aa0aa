-- Roster members paired with the timetable rows that spell their name.
FROM (FROM staff_roster JOIN class_schedule ON instructor = concat_ws(' ', firstname, lastname))
LEFT JOIN academic_years USING (semester)
WHERE semester >= '201409'
