WITH lectures AS (FROM {{described_rows}} WHERE is_timed AND schtype = 'Lecture')
SELECT semester, a.code AS code_a, b.code AS code_b,
       count(DISTINCT (a.crn, b.crn))
           FILTER (a.weekday = b.weekday AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute)
           AS clashing_pairs,
       count(DISTINCT (a.crn, b.crn)) AS section_pairs,
       clashing_pairs = section_pairs AS unavoidable
FROM lectures AS a JOIN lectures AS b USING (semester, cohort)
WHERE a.code < b.code
GROUP BY semester, a.code, b.code
HAVING clashing_pairs > 0
