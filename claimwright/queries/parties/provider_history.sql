WITH winners AS (
    SELECT upper(trim(provider_id, ' ')) AS provider, effective_date, specialty, region_code, in_network,
        (specialty, region_code, in_network) AS state
    FROM provider_feed
    WHERE provider <> '' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider, effective_date ORDER BY received_at DESC, change_id DESC) = 1
), changes AS (
    SELECT * FROM winners QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY provider ORDER BY effective_date)
)
SELECT provider AS provider_id, effective_date AS valid_from,
    lead(effective_date) OVER (PARTITION BY provider ORDER BY effective_date) AS valid_to,
    specialty, region_code, in_network
FROM changes
