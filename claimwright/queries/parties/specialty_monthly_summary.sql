SELECT service_year, service_month, coalesce(specialty, 'unknown') AS specialty,
    CASE WHEN valid_from IS NULL THEN 'unlisted' WHEN in_network THEN 'in' WHEN NOT in_network THEN 'out'
        ELSE 'unknown' END AS network,
    count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
    count(DISTINCT claims.provider_id) AS unique_providers
FROM {{classified_claims}} AS claims
LEFT JOIN {{provider_history}} AS history ON history.provider_id = claims.provider_id
    AND service_date >= valid_from AND service_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
