WITH versions AS (
    SELECT file_id, arrived_at, 's3://' || bucket_name || '/' || object_key AS address,
        lead(arrived_at) OVER (PARTITION BY bucket_name, object_key ORDER BY arrived_at, file_id) AS superseded_at
    FROM claim_files JOIN {{admit_files}} USING (file_id)
    WHERE admitted
), messages AS (
    SELECT *, min(sent_at) FILTER (status = 'SUCCEEDED') OVER (PARTITION BY file_id) AS completed_at
    FROM versions LEFT JOIN {{status_messages}}
        ON input_file = address AND sent_at >= arrived_at AND sent_at < coalesce(superseded_at, 'infinity')
)
SELECT file_id, arrived_at, superseded_at, completed_at,
    (epoch_us(completed_at) - epoch_us(arrived_at)) / 1e6 AS latency_seconds,
    count(DISTINCT run_id) FILTER (status = 'FAILED' AND sent_at < coalesce(completed_at, 'infinity')) AS failed_runs,
    coalesce(latency_seconds <= 86400, false) AS on_time
FROM messages
GROUP BY file_id, arrived_at, superseded_at, completed_at
