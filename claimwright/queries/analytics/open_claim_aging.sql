SELECT provider_id,
    CASE WHEN days_since_service < 0 THEN 'future' WHEN days_since_service <= 30 THEN '0-30'
        WHEN days_since_service <= 60 THEN '31-60' WHEN days_since_service <= 90 THEN '61-90'
        ELSE 'over 90' END AS age_band,
    count(*) AS open_claims, sum(amount)::DECIMAL(20, 2) AS open_amount, max(days_since_service) AS oldest_days
FROM {{current_claims}}
WHERE status IN ('SUBMITTED', 'PENDING', 'PROCESSED')
GROUP BY ALL
