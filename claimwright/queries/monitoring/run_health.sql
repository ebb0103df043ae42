WITH runs AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS taken FROM {{run_summaries}}
)
SELECT (first_seen AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS runs,
    count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded, count(*) FILTER (outcome = 'FAILED') AS failed,
    count(*) FILTER (outcome IS NULL) AS unfinished, 100 * failed / nullif(succeeded + failed, 0) AS failure_pct,
    avg(taken) FILTER (taken >= 0) AS avg_seconds, max(taken) FILTER (taken >= 0) AS max_seconds
FROM runs
GROUP BY run_date
