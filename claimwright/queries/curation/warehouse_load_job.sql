SELECT claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status,
    diagnosis_category, amount_category, file_id, row_no,
    min(loaded_at) OVER claim AS first_loaded_at, loaded_at AS last_loaded_at, count(*) OVER claim AS versions
FROM {{classified_claims}}
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (claim ORDER BY loaded_at DESC, file_id DESC, row_no DESC) = 1
