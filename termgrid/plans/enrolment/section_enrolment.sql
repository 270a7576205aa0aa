SELECT left(semester, 4) AS calendar_year, semester, code, crn, title, actual
FROM class_schedule
WHERE semester >= '2015' AND schtype = 'Lecture' AND right(code, 1) IN ('U', 'u')
QUALIFY row_number() OVER (PARTITION BY semester, code, crn ORDER BY actual DESC, title DESC) = 1
