WITH messages AS (
    SELECT DISTINCT message_id, lower(severity) AS severity, if(json_valid(payload), payload, '{}') AS body
    FROM topic_messages WHERE topic = 'errors'
), graded AS (
    SELECT message_id, body ->> '$.event_type' AS event_type, body ->> '$.error_type' AS error_type,
        CASE WHEN event_type = 'etl_job_failed' THEN 'critical'
            WHEN severity IN ('critical', 'high', 'medium', 'low') THEN severity ELSE 'high' END AS alert_level,
        CASE WHEN error_type IN ('TimeoutError', 'ThrottlingError') THEN 'retry'
            WHEN error_type = 'ValidationError' THEN 'quarantine' ELSE 'alert' END AS next_action
    FROM messages
)
SELECT message_id,
    unnest(
        ['email', 'sms', 'pager'][1:CASE alert_level WHEN 'critical' THEN 3 WHEN 'high' THEN 2 ELSE 1 END]
    ) AS channel,
    event_type, error_type, alert_level, next_action
FROM graded
