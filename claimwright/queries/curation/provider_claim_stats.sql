SELECT file_id, row_no, provider_id, amount,
    count(*) OVER provider AS provider_claim_count,
    (sum(amount) OVER provider)::DECIMAL(20, 2) AS provider_total_amount,
    provider_total_amount::DOUBLE / provider_claim_count AS provider_avg_amount
FROM {{classified_claims}}
WINDOW provider AS (PARTITION BY provider_id)
