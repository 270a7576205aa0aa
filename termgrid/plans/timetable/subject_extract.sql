SELECT *
FROM class_schedule
WHERE split_part(code, ' ', 1) IN ('CSCI', 'CHEM', 'PHY') AND semester IN {{standard_terms}}
