SELECT service_date, diagnosis_category, count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
    sum(amount)::DOUBLE / count(*) AS avg_amount, count(DISTINCT patient_id) AS unique_patients,
    count(DISTINCT provider_id) AS unique_providers, true AS is_summary
FROM {{classified_claims}}
GROUP BY service_date, diagnosis_category
