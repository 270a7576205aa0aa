WITH fitted AS (
    SELECT code, term_month, count(*) AS n_years, max(year) AS last_year,
           (n_years * sum(year * enrolment) - sum(year) * sum(enrolment))
               / (n_years * sum(year * year) - sum(year) * sum(year)) AS growth,
           (sum(enrolment) + growth * (n_years * (last_year + 1) - sum(year))) / n_years AS next_year
    FROM {{seasonal_enrolment}}
    GROUP BY code, term_month
)
SELECT code, term_month, n_years, last_year, if(abs(growth) < 1e-6, 0, growth) AS slope,
       if(abs(next_year) < 1e-6, 0, next_year) AS projection
FROM fitted
WHERE n_years >= 3
