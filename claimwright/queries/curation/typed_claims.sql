-- Raw records with the day, number and cents that their text stands for.
WITH parts AS (
    SELECT *,
        regexp_extract(service_date, '(?s)^[\s\v]*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?[\s\v]*$',
                       ['y', 'm', 'd']) AS written,
        nullif(regexp_extract(amount, '^[\s\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\v]*$', 1), '')
            AS numeral
    FROM claim_rows
)
SELECT * EXCLUDE (written),
    CASE WHEN written.y NOT IN ('', '0000') THEN try_cast(
        written.y || '-' || coalesce(nullif(written.m, ''), '1') || '-' || coalesce(nullif(written.d, ''), '1') AS DATE
    ) END AS day,
    try_cast(numeral AS DOUBLE) AS number,
    try_cast(numeral AS DECIMAL(10, 2)) AS cents
FROM parts
