WITH rates AS (
    SELECT file_id,
        100 * (count(claim_id) + count(patient_id) + count(provider_id) + count(service_date) + count(diagnosis_code)
               + count(procedure_code) + count(amount) + count(status)) / (8 * count(*)) AS completeness_rate,
        100 * count(*) FILTER (error_count = 0) / count(*) AS accuracy_rate,
        100 * max(duplicate_rows) / count(*) AS duplicate_rate,
        100 * count(*) FILTER (loaded_at <= arrived_at + INTERVAL 24 HOURS) / count(*) AS timeliness_rate
    FROM claim_rows
    JOIN {{validate_claim_rows}} USING (file_id, row_no)
    JOIN {{check_business_rules}} USING (file_id)
    JOIN claim_files USING (file_id)
    GROUP BY file_id
)
SELECT *, concat_ws(',',
        CASE WHEN completeness_rate < 95 THEN 'completeness' END, CASE WHEN accuracy_rate < 98 THEN 'accuracy' END,
        CASE WHEN duplicate_rate > 1 THEN 'duplicates' END, CASE WHEN timeliness_rate < 100 THEN 'timeliness' END
    ) AS failed_checks,
    failed_checks = '' AS accepted,
    0.3 * completeness_rate + 0.4 * accuracy_rate + 0.2 * (100 - duplicate_rate) + 0.1 * timeliness_rate
        AS weighted_score
FROM rates
