WITH held AS (
    SELECT file_id, error_records AS errors_before
    FROM {{file_validation_job}} JOIN {{admit_files}} USING (file_id)
    WHERE admitted AND overall_status = 'FAILED'
), marked AS (
    SELECT file_id, row_no, loaded_at, payer_code, replaces_claim_id, note,
        [claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status] AS written,
        [CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN v END FOR v IN written] AS kept,
        try_cast(CASE
            WHEN regexp_full_match(service_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN nullif(service_date[7:10], '0000') || '-' || service_date[1:2] || '-' || service_date[4:5]
            WHEN regexp_full_match(service_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN nullif(service_date[1:4], '0000') || '-' || service_date[6:7] || '-' || service_date[9:10]
            WHEN regexp_full_match(service_date, '[0-9]{8}')
                THEN nullif(service_date[1:4], '0000') || '-' || service_date[5:6] || '-' || service_date[7:8]
        END AS DATE)::VARCHAR AS converted
    FROM claim_rows JOIN held USING (file_id)
), changes AS (
    SELECT file_id, sum(list_count(written) - list_count(kept)) AS nulled, count(converted) AS dates
    FROM marked GROUP BY ALL
)
SELECT * FROM (
    -- From here on, the translated records stand in for the landed ones, and a known status for the added one.
    WITH claim_rows AS (
        SELECT * EXCLUDE (written, kept, converted), kept[1] AS claim_id, kept[2] AS patient_id, kept[3] AS provider_id,
            coalesce(converted, kept[4]) AS service_date, kept[5] AS diagnosis_code, kept[6] AS procedure_code,
            kept[7] AS amount, if(kept[8] = 'cancelled', 'denied', kept[8]) AS status
        FROM marked
    ), warned AS (
        SELECT file_id, count(*) AS warned_rows
        FROM claim_rows JOIN claim_files USING (file_id) JOIN {{validate_claim_rows}} USING (file_id, row_no)
        WHERE warnings <> '' OR patient_id = 'PAT000000' AND 'patient_id' IN header_fields
        GROUP BY ALL
    )
    SELECT file_id, if(overall_status = 'PASSED', 'RELEASED', 'HELD') AS outcome, total_records,
        coalesce(nulled, 0)::BIGINT AS nulled_values, coalesce(dates, 0) AS converted_dates,
        errors_before, error_records, coalesce(warned_rows, 0) AS warning_records, rules_valid,
        if(outcome = 'HELD', total_records, 0) AS quarantined_records,
        if(outcome = 'HELD', 0, coalesce(clean_rows, 0)) AS loaded_records,
        if(outcome = 'HELD', 0, coalesce(clean_amount, 0))::DECIMAL(20, 2) AS loaded_amount
    FROM held
    JOIN {{file_validation_job}} USING (file_id)
    LEFT JOIN changes USING (file_id)
    LEFT JOIN warned USING (file_id)
    LEFT JOIN (
        SELECT file_id, count(*) AS clean_rows, sum(amount) AS clean_amount FROM {{classified_claims}} GROUP BY ALL
    ) USING (file_id)
)
