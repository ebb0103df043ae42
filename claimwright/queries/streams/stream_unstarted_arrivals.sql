WITH arrivals AS (
    SELECT event_id, record_no, 's3://' || bucket_name || '/' || object_key AS input_file, sent_at
    FROM {{judged_arrivals}} WHERE outcome = 'STARTED'
)
SELECT * FROM arrivals
WHERE NOT EXISTS (
    SELECT 1 FROM {{status_messages}} AS messages
    WHERE status = 'STARTED' AND messages.input_file = arrivals.input_file
        AND messages.sent_at BETWEEN arrivals.sent_at AND arrivals.sent_at + INTERVAL 300 SECONDS
)
