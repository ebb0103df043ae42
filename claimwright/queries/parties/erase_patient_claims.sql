WITH claims AS (
    SELECT *, patient_id IN (
        SELECT upper(trim(patient_id, ' ')) AS id FROM patient_feed WHERE erase_requested AND id <> ''
    ) AS erased
    FROM {{classified_claims}}
)
SELECT service_year, service_month, count(*) FILTER (erased) AS erased_records,
    count(DISTINCT patient_id) FILTER (erased) AS erased_patients, count(*) FILTER (NOT erased) AS remaining_records,
    coalesce(sum(amount) FILTER (NOT erased), 0)::DECIMAL(20, 2) AS remaining_amount
FROM claims
GROUP BY ALL
