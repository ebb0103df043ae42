SELECT service_year, service_quarter, diagnosis_category,
    (row_number() OVER (peers ORDER BY sum(amount) DESC, provider_id))::INT AS spend_rank,
    provider_id, count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
    100 * sum(amount)::DOUBLE / (sum(sum(amount)) OVER peers)::DOUBLE AS share_pct
FROM {{current_claims}}
GROUP BY service_year, service_quarter, diagnosis_category, provider_id
WINDOW peers AS (PARTITION BY service_year, service_quarter, diagnosis_category)
QUALIFY spend_rank <= 10
