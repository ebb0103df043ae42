WITH records AS (
    SELECT file_id, row_no, bucket_name, date_trunc('month', arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_month,
        count(*) OVER (PARTITION BY bucket_name, arrival_month) AS total_rows
    FROM claim_rows JOIN claim_files USING (file_id)
)
SELECT bucket_name, arrival_month, if(message LIKE 'Invalid%', split_part(message, ':', 1), message) AS rule_name,
    count(*) AS failing_rows, count(DISTINCT file_id) AS failing_files, total_rows,
    100 * count(*) / total_rows AS failure_pct
FROM records JOIN {{row_messages}} USING (file_id, row_no)
WHERE kind = 'error'
GROUP BY bucket_name, arrival_month, rule_name, total_rows
