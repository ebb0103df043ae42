WITH counts AS (
    SELECT file_id, 's3://' || bucket_name || '/' || object_key AS file_path,
        printf('VAL_20240601_000000_%04d', ('0x' || left(md5(object_key), 8))::BIGINT % 10000) AS report_id,
        count(row_no) AS total_records, count(*) FILTER (is_valid) AS valid_records,
        count(*) FILTER (NOT is_valid) AS error_records, count(*) FILTER (warnings <> '') AS warning_records
    FROM claim_files LEFT JOIN {{validate_claim_rows}} USING (file_id)
    GROUP BY ALL
)
SELECT counts.*, if(total_records = 0, 0, 100 * error_records / total_records) AS error_rate,
    headers.is_valid AS schema_valid, error_rate <= 5 AS quality_valid, rules.is_valid AS rules_valid,
    if(schema_valid AND quality_valid AND rules_valid, 'PASSED', 'FAILED') AS overall_status,
    concat_ws('; ',
        CASE WHEN NOT schema_valid THEN 'Fix schema issues before reprocessing' END,
        CASE WHEN error_rate > 1 THEN 'Review data quality issues' END,
        CASE WHEN NOT rules_valid THEN 'Address business rule violations' END,
        CASE WHEN warning_records > 0 THEN 'Review warnings for potential data issues' END) AS recommendations
FROM counts
JOIN {{check_file_schemas}} AS headers USING (file_id)
JOIN {{check_business_rules}} AS rules USING (file_id)
