SELECT file_id, row_no, claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status
FROM {{classified_claims}}
