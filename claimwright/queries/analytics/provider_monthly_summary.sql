SELECT provider_id, service_year, service_month, count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
    count(DISTINCT patient_id) AS unique_patients, count(DISTINCT diagnosis_category) AS diagnosis_variety
FROM {{classified_claims}}
GROUP BY ALL
