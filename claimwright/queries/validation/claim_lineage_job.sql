WITH files AS (
    SELECT file_id, 's3://' || bucket_name || '/' || object_key AS source_file,
        CASE WHEN NOT admitted THEN 'SKIPPED' WHEN overall_status IS NULL THEN 'ERROR'
            WHEN overall_status = 'FAILED' THEN 'QUARANTINED' ELSE 'LOADED' END AS outcome,
        CASE WHEN NOT admitted THEN reject_reason WHEN NOT schema_valid THEN 'schema'
            WHEN NOT quality_valid THEN 'quality' WHEN NOT rules_valid THEN 'rules' END AS file_reason
    FROM claim_files JOIN {{admit_files}} USING (file_id) LEFT JOIN {{file_validation_job}} USING (file_id)
), standing AS (
    SELECT claim_id AS id, file_id AS current_file_id, row_no AS current_row_no
    FROM {{classified_claims}} JOIN files USING (file_id)
    WHERE outcome = 'LOADED'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, file_id DESC, row_no DESC) = 1
)
SELECT file_id, row_no, id AS claim_id, source_file,
    CASE WHEN outcome IS NULL THEN 'UNLISTED' WHEN outcome <> 'LOADED' THEN outcome
        WHEN dropped_for IS NOT NULL THEN 'REJECTED'
        WHEN file_id = current_file_id AND row_no = current_row_no THEN 'CURRENT' ELSE 'SUPERSEDED' END AS fate,
    if(outcome = 'LOADED', dropped_for, file_reason) AS reason, current_file_id, current_row_no
FROM (SELECT file_id, row_no, upper(trim(claim_id, ' ')) AS id FROM claim_rows)
LEFT JOIN files USING (file_id)
LEFT JOIN (SELECT file_id, row_no, reason AS dropped_for FROM {{rejected_claims}}) USING (file_id, row_no)
LEFT JOIN standing USING (id)
