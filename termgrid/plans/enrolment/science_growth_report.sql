SELECT * FROM {{subject_growth_report}} WHERE subject IN ('CSCI', 'CHEM')
