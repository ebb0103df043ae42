SELECT claim_id, count(DISTINCT file_id) AS file_count, count(*) AS records,
    CASE WHEN count(DISTINCT (patient_id, provider_id, service_date)) > 1 THEN 'conflict'
        WHEN count(DISTINCT (diagnosis_code, procedure_code, amount, status)) > 1 THEN 'update' ELSE 'copy' END AS kind,
    (sum(amount) - max(amount))::DECIMAL(20, 2) AS excess_amount
FROM {{classified_claims}}
GROUP BY claim_id
HAVING file_count > 1
