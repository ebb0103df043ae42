SELECT patient_id, count(*) AS patient_total_claims, sum(amount)::DECIMAL(20, 2) AS patient_total_amount,
    CASE WHEN count(*) > 10 AND sum(amount) > 50000 THEN 'High'
        WHEN count(*) > 5 OR sum(amount) > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score
FROM {{classified_claims}}
GROUP BY patient_id
