-- Each well-formed status update once.
WITH messages AS (
    SELECT DISTINCT message_id, sent_at, if(json_valid(payload), payload, '{}') AS body FROM topic_messages
)
SELECT message_id, sent_at, body ->> '$.glue_job_run_id' AS run_id, body ->> '$.status' AS status,
    body ->> '$.input_file' AS input_file
FROM messages
WHERE (body ->> '$.event_type') = 'job_status_update' AND run_id IS NOT NULL
    AND status IN ('STARTED', 'SUCCEEDED', 'FAILED')
