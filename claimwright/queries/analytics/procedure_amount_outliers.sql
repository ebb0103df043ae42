WITH claims AS (
    SELECT file_id, row_no, procedure_code, amount FROM {{classified_claims}} WHERE procedure_code <> ''
), quartiles AS (
    SELECT procedure_code, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS median_amount,
        amounts[(3 * n + 3) // 4] AS q3
    FROM (SELECT procedure_code, list(amount ORDER BY amount) AS amounts, count(*) AS n FROM claims GROUP BY ALL)
    WHERE n >= 20
)
SELECT *, if(amount > q3, 'high', 'low') AS side
FROM claims JOIN quartiles USING (procedure_code)
WHERE amount > q3 + 3 * (q3 - q1) OR amount < q1 - 3 * (q3 - q1)
