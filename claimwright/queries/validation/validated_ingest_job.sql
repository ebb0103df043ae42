SELECT file_id,
    CASE WHEN NOT admitted THEN 'SKIPPED' WHEN overall_status IS NULL THEN 'ERROR'
        WHEN overall_status = 'FAILED' THEN 'QUARANTINED' ELSE 'LOADED' END AS outcome,
    coalesce(raw_rows, 0) AS input_records,
    if(outcome = 'QUARANTINED', input_records, 0) AS quarantined_records,
    if(outcome = 'LOADED', coalesce(clean_rows, 0), 0) AS loaded_records,
    if(outcome = 'LOADED', coalesce(clean_amount, 0), 0)::DECIMAL(20, 2) AS loaded_amount
FROM {{admit_files}}
LEFT JOIN {{file_validation_job}} USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS raw_rows FROM claim_rows GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS clean_rows, sum(amount) AS clean_amount FROM {{classified_claims}} GROUP BY ALL
) USING (file_id)
