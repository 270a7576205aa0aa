WITH people AS (
    SELECT lastname, firstname, firstname || ' ' || lastname AS exact, lastname || ' ' || firstname AS swapped
    FROM staff_roster
), spellings AS (
    SELECT instructor, count(*) AS n FROM class_schedule GROUP BY ALL
), forms AS (
    SELECT name, [word FOR word IN regexp_extract_all(lower(name), '[^\s\pZ]+') IF word NOT LIKE '_.'] AS form
    FROM (SELECT exact AS name FROM people UNION SELECT swapped FROM people UNION SELECT instructor FROM spellings)
), compared AS (
    SELECT lastname, firstname, instructor, n,
           CASE WHEN instructor = exact THEN 'exact' WHEN listed.form = own.form THEN 'loose'
                WHEN listed.form = reversed.form THEN 'swapped' END AS kind
    FROM people, spellings, forms AS listed, forms AS own, forms AS reversed
    WHERE listed.name = instructor AND own.name = exact AND reversed.name = swapped
)
SELECT lastname, firstname,
       coalesce(sum(n) FILTER (kind = 'exact'), 0)::BIGINT AS exact_rows,
       coalesce(sum(n) FILTER (kind = 'loose'), 0)::BIGINT AS loose_rows,
       coalesce(sum(n) FILTER (kind = 'swapped'), 0)::BIGINT AS swapped_rows,
       coalesce(list(instructor ORDER BY instructor) FILTER (kind != 'exact'), []) AS missed_spellings
FROM people LEFT JOIN compared USING (lastname, firstname)
GROUP BY ALL
