SELECT service_year, service_month, diagnosis_category, count(*) AS claim_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount, sum(amount)::DOUBLE / count(*) AS avg_amount,
    count(DISTINCT patient_id) AS unique_patients
FROM {{classified_claims}}
GROUP BY ALL
