WITH arrivals AS {{judged_arrivals}}
SELECT event_id, record_no, outcome, 's3://' || bucket_name || '/' || object_key AS input_file,
    bucket_name || '-processed' AS output_bucket, size_bytes AS file_size,
    CASE WHEN size_bytes > 1e9 THEN 200 WHEN size_bytes > 1e8 THEN 50 ELSE 10 END AS target_partitions,
    printf('claims-etl-%s-%04d', strftime(sent_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S'),
           ('0x' || left(md5(object_key), 8))::BIGINT % 10000) AS job_id
FROM arrivals WHERE outcome = 'STARTED'
UNION ALL BY NAME
SELECT event_id, record_no, outcome FROM arrivals WHERE outcome <> 'STARTED'
