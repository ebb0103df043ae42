WITH keys AS (
    SELECT file_id, unnest(['claim_id', 'patient_id', 'provider_id', 'service_date']) AS field,
        unnest([claim_id, patient_id, provider_id, day::VARCHAR]) AS value
    FROM {{typed_claims}}
)
SELECT file_id, field, count(*) FILTER (value IS NULL) AS null_count, 100 * count(value) / count(*) AS completeness_rate
FROM keys
GROUP BY ALL
