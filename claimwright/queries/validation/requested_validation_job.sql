WITH asked AS (
    SELECT request_id, sent_at, file_id, files.object_key
    FROM {{resolve_requests}} AS requests
    JOIN validation_requests USING (request_id)
    LEFT JOIN claim_files AS files
        ON files.bucket_name = requests.bucket_name AND files.object_key = requests.object_key AND arrived_at <= sent_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT request_id, file_id,
    CASE overall_status WHEN 'PASSED' THEN 'validation_success' WHEN 'FAILED' THEN 'validation_failure'
        ELSE 'error' END AS event_type,
    if(overall_status = 'PASSED', 'processing', 'errors') AS topic,
    CASE overall_status WHEN 'PASSED' THEN NULL WHEN 'FAILED' THEN 'medium' ELSE 'high' END AS severity,
    total_records, error_records,
    CASE WHEN overall_status IS NOT NULL THEN 'validation-reports/' || replace(object_key, '/', '_') || '_validation_'
        || strftime(sent_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.json' END AS report_key
FROM asked LEFT JOIN {{file_validation_job}} USING (file_id)
