WITH newest AS (
    SELECT file_id FROM claim_files JOIN {{admit_files}} USING (file_id) WHERE admitted
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT service_year, service_month, diagnosis_category, count(*) AS claim_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount, sum(amount)::DOUBLE / count(*) AS avg_amount,
    count(DISTINCT patient_id) AS unique_patients
FROM {{classified_claims}} JOIN newest USING (file_id)
GROUP BY ALL
