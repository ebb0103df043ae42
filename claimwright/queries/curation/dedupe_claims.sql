SELECT claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status,
    file_id, row_no, copies
FROM {{first_claims}}
