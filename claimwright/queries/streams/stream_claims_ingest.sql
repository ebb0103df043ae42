SELECT file_id, row_no, claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status,
    source_file, service_year, service_month, diagnosis_category, amount_category, provider_claim_count,
    provider_total_amount, patient_total_claims, patient_total_amount, risk_score
FROM {{claims_etl_job}} JOIN {{admit_files}} USING (file_id)
WHERE admitted
