SELECT file_id, arrived_at, failed_runs, if(failed_runs <= 2, 'retry', 'manual_review') AS next_step
FROM {{end_to_end_latency}}
WHERE completed_at IS NULL AND superseded_at IS NULL AND failed_runs > 0
