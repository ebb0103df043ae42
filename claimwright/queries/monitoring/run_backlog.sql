WITH waits AS (
    SELECT epoch_us(claim_files.arrived_at) AS came, epoch_us(coalesce(completed_at, superseded_at)) AS went, size_bytes
    FROM {{end_to_end_latency}} JOIN claim_files USING (file_id)
), moves AS (
    SELECT came AS instant, 1 AS step, size_bytes FROM waits
    UNION ALL
    SELECT went, -1, size_bytes FROM waits WHERE went IS NOT NULL
    UNION ALL
    SELECT unnest(range(min(came) // 3600000000 * 3600000000, epoch_us(DATE '2024-06-01'), 3600000000)), 0, 0 FROM waits
), levels AS (
    SELECT *, sum(step) OVER so_far AS files, sum(step * size_bytes) OVER so_far AS bytes
    FROM moves WINDOW so_far AS (ORDER BY instant)
)
SELECT to_timestamp(instant // 3600000000 * 3600) AS hour_start,
    count(*) FILTER (step = 1) AS arrivals, count(*) FILTER (step = -1) AS departures,
    arg_max(files, instant)::BIGINT AS backlog_files, arg_max(bytes, instant)::BIGINT AS backlog_bytes,
    max(files)::BIGINT AS peak_files
FROM levels
WHERE instant < epoch_us(DATE '2024-06-01')
GROUP BY ALL
