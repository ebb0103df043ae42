SELECT run_id, input_file,
    coalesce(outcome, if(started_at < TIMESTAMPTZ '2024-05-30 00:00:00+00', 'TIMED_OUT', 'RUNNING')) AS run_status,
    started_at, ended_at, messages
FROM {{run_summaries}}
