WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, claim_id) AS copy_no FROM {{typed_claims}}
), profiles AS (
    SELECT file_id, count(*) AS total_records,
        100 * count(claim_id) / count(*) AS claim_id_completeness,
        100 * count(patient_id) / count(*) AS patient_id_completeness,
        100 * count(provider_id) / count(*) AS provider_id_completeness,
        100 * count(day) / count(*) AS service_date_completeness,
        count(*) FILTER (copy_no = 2) AS duplicate_claims,
        count(*) FILTER (cents <= 0) AS negative_amounts,
        count(*) FILTER (day > DATE '2024-06-01') AS future_dates
    FROM records GROUP BY file_id
)
SELECT *, greatest(0, 100 - (
    least(20, 100 * duplicate_claims / total_records)
    + least(10, 100 * negative_amounts / total_records)
    + least(10, 100 * future_dates / total_records)
    + if(claim_id_completeness < 95, (100 - claim_id_completeness) / 2, 0)
    + if(patient_id_completeness < 95, (100 - patient_id_completeness) / 2, 0)
    + if(provider_id_completeness < 95, (100 - provider_id_completeness) / 2, 0)
    + if(service_date_completeness < 95, (100 - service_date_completeness) / 2, 0)
)) AS quality_score
FROM profiles
