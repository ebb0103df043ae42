SELECT deployment, component, count(*) AS invocations, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms,
    max(100 * max_memory_mb / memory_mb) FILTER (memory_mb > 0) AS peak_memory_pct
FROM {{distinct_logs}}
WHERE duration_ms IS NOT NULL
    AND ts BETWEEN TIMESTAMPTZ '2024-05-25 12:00:00+00' AND TIMESTAMPTZ '2024-05-31 00:00:00+00'
GROUP BY ALL
