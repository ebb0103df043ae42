WITH headers AS (
    SELECT file_id, [name FOR name IN header_fields IF name IS NOT NULL] AS header,
        ['claim_id', 'patient_id', 'provider_id', 'service_date',
         'diagnosis_code', 'procedure_code', 'amount', 'status'] AS required
    FROM claim_files WHERE header_fields IS NOT NULL
)
SELECT file_id, len(header)::INT AS field_count,
    coalesce(array_to_string([name FOR name IN required IF name NOT IN header], ','), '') AS missing_fields,
    coalesce(array_to_string([name FOR name IN header IF name NOT IN required], ','), '') AS extra_fields,
    missing_fields = '' AS is_valid
FROM headers
