-- Clean records with all their columns and categories.
WITH clean AS (
    SELECT file_id, row_no, loaded_at,
        upper(trim(claim_id, ' ')) AS claim_id,
        upper(trim(patient_id, ' ')) AS patient_id,
        upper(trim(provider_id, ' ')) AS provider_id,
        day AS service_date,
        upper(trim(diagnosis_code, ' ')) AS diagnosis_code,
        upper(trim(procedure_code, ' ')) AS procedure_code,
        cents AS amount,
        upper(trim(status, ' ')) AS status,
        payer_code, replaces_claim_id, note
    FROM {{typed_claims}}
    WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL AND day IS NOT NULL
        AND cents > 0 AND cents < 1000000
)
SELECT *,
    year(service_date)::INT AS service_year,
    month(service_date)::INT AS service_month,
    quarter(service_date)::INT AS service_quarter,
    (DATE '2024-06-01' - service_date)::INT AS days_since_service,
    CASE left(diagnosis_code, 1)
        WHEN 'A' THEN 'Infectious' WHEN 'C' THEN 'Oncology' WHEN 'E' THEN 'Endocrine'
        WHEN 'I' THEN 'Circulatory' WHEN 'J' THEN 'Respiratory' WHEN 'K' THEN 'Digestive'
        WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary' WHEN 'S' THEN 'Injury'
        ELSE 'Other'
    END AS diagnosis_category,
    CASE WHEN amount < 100 THEN 'Low' WHEN amount < 1000 THEN 'Medium' WHEN amount < 10000 THEN 'High'
        ELSE 'Very High' END AS amount_category
FROM clean
