SELECT bucket_name, object_key, size_bytes, first(event_id ORDER BY sent_at, event_id) AS first_event_id,
    min(sent_at) AS first_sent_at, count(DISTINCT event_id) AS notifications
FROM {{judged_arrivals}}
WHERE outcome = 'STARTED'
GROUP BY ALL
