SELECT file_id, row_no, claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status,
    payer_code, replaces_claim_id, note,
    TIMESTAMPTZ '2024-06-01 00:00:00+00' AS processed_date,
    printf('claims-etl-20240601-000000-%04d', ('0x' || left(md5(file_id::VARCHAR), 8))::BIGINT % 10000) AS job_run_id,
    's3://' || bucket_name || '/' || object_key AS source_file,
    service_year, service_month, service_quarter, days_since_service, diagnosis_category, amount_category,
    (sum(amount) OVER provider)::DECIMAL(20, 2) AS provider_total_amount,
    count(*) OVER provider AS provider_claim_count,
    provider_total_amount::DOUBLE / provider_claim_count AS provider_avg_amount,
    false AS is_summary,
    count(*) OVER patient AS patient_total_claims,
    (sum(amount) OVER patient)::DECIMAL(20, 2) AS patient_total_amount,
    CASE WHEN patient_total_claims > 10 AND patient_total_amount > 50000 THEN 'High'
        WHEN patient_total_claims > 5 OR patient_total_amount > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score,
    '1.0' AS etl_version,
    'healthcare_claims' AS data_source
FROM {{classified_claims}} LEFT JOIN claim_files USING (file_id)
WINDOW provider AS (PARTITION BY file_id, provider_id), patient AS (PARTITION BY file_id, patient_id)
