-- One row per run, with its earliest start and its latest verdict.
SELECT run_id, first(input_file ORDER BY sent_at, message_id) AS input_file, min(sent_at) AS first_seen,
    min(sent_at) FILTER (status = 'STARTED') AS started_at, max(sent_at) FILTER (status <> 'STARTED') AS ended_at,
    last(status ORDER BY sent_at, message_id) FILTER (status <> 'STARTED') AS outcome, count(*) AS messages
FROM {{status_messages}}
GROUP BY run_id
