WITH lines AS (
    SELECT *, try_cast(regexp_extract(
        message, '(Processing complete|completed successfully) in ([0-9]+(\.[0-9]+)?) seconds', 2
    ) AS DOUBLE) AS taken
    FROM {{distinct_logs}}
)
SELECT deployment, component, bin_start, count(*) AS runs,
    avg(taken) AS avg_seconds, max(taken) AS max_seconds, min(taken) AS min_seconds
FROM lines
WHERE taken IS NOT NULL
GROUP BY ALL
