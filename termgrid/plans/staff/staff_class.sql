SELECT DISTINCT subject, instructor, semester, code,
       if(EXISTS (
           FROM staff_patterns AS p
           WHERE p.subject = r.subject AND staff_list = 'core' AND instructor ILIKE name_pattern
       ), 'core', 'sessional') AS staff_class
FROM {{described_rows}} AS r
WHERE semester > '2015' AND schtype = 'Lecture' AND right(code, 1) IN ('U', 'u')
