WITH lines AS (
    SELECT *, replace(regexp_extract(message, 'Processed ([0-9]+(,+[0-9]+)*) records', 1), ',', '') AS digits
    FROM {{distinct_logs}}
)
SELECT deployment, component, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    count(*) AS log_lines, sum(digits::BIGINT)::BIGINT AS records
FROM lines
WHERE length(digits) BETWEEN 1 AND 15
GROUP BY ALL
