SELECT deployment, component, bin_start, count(*) AS reports,
    avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms, min(duration_ms) AS min_ms
FROM {{distinct_logs}}
WHERE record_type = 'REPORT'
GROUP BY ALL
