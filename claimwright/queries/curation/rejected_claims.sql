SELECT file_id, row_no, claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status,
    CASE
        WHEN claim_id IS NULL THEN 'missing_claim_id'
        WHEN patient_id IS NULL THEN 'missing_patient_id'
        WHEN provider_id IS NULL THEN 'missing_provider_id'
        WHEN service_date IS NULL THEN 'missing_service_date'
        WHEN day IS NULL THEN 'bad_service_date'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN cents IS NULL THEN 'bad_amount'
        WHEN cents <= 0 THEN 'amount_not_positive'
        WHEN cents >= 1000000 THEN 'amount_too_large'
    END AS reason
FROM {{typed_claims}}
WHERE reason IS NOT NULL
