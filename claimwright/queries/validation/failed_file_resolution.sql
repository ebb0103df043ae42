WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY arrived_at, file_id) AS version
    FROM claim_files JOIN {{file_validation_job}} USING (file_id)
)
SELECT failed.file_id, failed.bucket_name, failed.object_key,
    arg_min(later.file_id, later.version) FILTER (later.overall_status = 'PASSED') AS fixed_by,
    min(epoch_us(later.arrived_at) - epoch_us(failed.arrived_at)) FILTER (later.overall_status = 'PASSED') / 1e6 / 3600
        AS hours_to_fix,
    coalesce(min(later.version - failed.version - 1) FILTER (later.overall_status = 'PASSED'), count(later.file_id))
        AS failed_retries,
    failed.total_records AS held_records
FROM versions AS failed
LEFT JOIN versions AS later
    ON later.bucket_name = failed.bucket_name AND later.object_key = failed.object_key
    AND later.version > failed.version
WHERE failed.overall_status = 'FAILED'
GROUP BY ALL
