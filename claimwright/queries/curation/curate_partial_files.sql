WITH kept AS (
    SELECT file_id, row_no, header_fields AS header,
        CASE WHEN 'claim_id' IN header THEN upper(trim(claim_id, ' ')) END AS claim_id,
        CASE WHEN 'patient_id' IN header THEN upper(trim(patient_id, ' ')) END AS patient_id,
        CASE WHEN 'provider_id' IN header THEN upper(trim(provider_id, ' ')) END AS provider_id,
        CASE WHEN 'service_date' IN header THEN day END AS service_date,
        CASE WHEN 'diagnosis_code' IN header THEN upper(trim(diagnosis_code, ' ')) END AS diagnosis_code,
        CASE WHEN 'procedure_code' IN header THEN upper(trim(procedure_code, ' ')) END AS procedure_code,
        CASE WHEN 'amount' IN header THEN cents END AS amount,
        CASE WHEN 'status' IN header THEN upper(trim(status, ' ')) END AS status
    FROM {{typed_claims}} AS raw JOIN claim_files USING (file_id) JOIN {{check_file_schemas}} USING (file_id)
    WHERE NOT is_valid
        AND (raw.claim_id IS NOT NULL OR 'claim_id' NOT IN header)
        AND (raw.patient_id IS NOT NULL OR 'patient_id' NOT IN header)
        AND (raw.provider_id IS NOT NULL OR 'provider_id' NOT IN header)
        AND (day IS NOT NULL OR 'service_date' NOT IN header)
        AND (cents > 0 AND cents < 1000000 OR 'amount' NOT IN header)
)
SELECT * EXCLUDE (header),
    year(service_date)::INT AS service_year,
    month(service_date)::INT AS service_month,
    CASE WHEN 'diagnosis_code' IN header THEN CASE left(diagnosis_code, 1)
        WHEN 'A' THEN 'Infectious' WHEN 'C' THEN 'Oncology' WHEN 'E' THEN 'Endocrine'
        WHEN 'I' THEN 'Circulatory' WHEN 'J' THEN 'Respiratory' WHEN 'K' THEN 'Digestive'
        WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary' WHEN 'S' THEN 'Injury'
        ELSE 'Other'
    END END AS diagnosis_category,
    CASE WHEN amount < 100 THEN 'Low' WHEN amount < 1000 THEN 'Medium' WHEN amount < 10000 THEN 'High'
        WHEN amount >= 10000 THEN 'Very High' END AS amount_category,
    CASE WHEN NOT list_has_all(header, ['patient_id', 'amount', 'diagnosis_code']) THEN NULL
        WHEN count(*) OVER patient > 10 AND sum(amount) OVER patient > 50000 THEN 'High'
        WHEN count(*) OVER patient > 5 OR sum(amount) OVER patient > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score,
    if('service_date' IN header, 'partitioned', 'flat') AS layout
FROM kept
WINDOW patient AS (PARTITION BY file_id, patient_id)
