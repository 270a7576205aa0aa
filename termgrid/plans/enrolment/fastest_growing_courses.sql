WITH courses AS {{seasonal_enrolment}},
gains AS (
    SELECT now.semester, split_part(code, ' ', 1) AS subject, code, now.enrolment, past.enrolment AS previous,
           now.enrolment - past.enrolment AS gain
    FROM courses AS now JOIN courses AS past USING (code, term_month)
    WHERE past.year = now.year - 1
)
SELECT semester, subject, (row_number() OVER (PARTITION BY semester, subject ORDER BY gain DESC, code))::INT AS place,
       code, enrolment, previous, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 3
