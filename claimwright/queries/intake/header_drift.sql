WITH pairs AS (
    SELECT file_id, bucket_name, [name FOR name IN header_fields IF name IS NOT NULL] AS header,
        lag(header) OVER sender AS previous, lag(file_id) OVER sender AS previous_file_id
    FROM claim_files
    WHERE header_fields IS NOT NULL
    WINDOW sender AS (PARTITION BY bucket_name ORDER BY arrived_at, file_id)
), changes AS (
    SELECT *, list_sort(list_distinct([name FOR name IN header IF name NOT IN previous])) AS added,
        list_sort(list_distinct([name FOR name IN previous IF name NOT IN header])) AS removed
    FROM pairs WHERE header <> previous
)
SELECT file_id, bucket_name, previous_file_id,
    coalesce(array_to_string(added, ','), '') AS added_fields,
    coalesce(array_to_string(removed, ','), '') AS removed_fields,
    list_has_any(removed, ['claim_id', 'patient_id', 'provider_id', 'service_date',
                           'diagnosis_code', 'procedure_code', 'amount', 'status']) AS breaking
FROM changes
