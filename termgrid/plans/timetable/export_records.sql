SELECT array_to_string(
    [
        CASE WHEN field IS NULL THEN 'None'
             WHEN regexp_matches(field, '[;"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
             ELSE field END
        FOR field IN fields
    ],
    ';'
) AS line
FROM (SELECT [*COLUMNS(*)] AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM class_schedule))
