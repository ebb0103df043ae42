WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, claim_id) AS copies FROM {{typed_claims}}
), counts AS (
    SELECT file_id,
        count(row_no) FILTER (copies > 1 AND 'claim_id' IN header_fields) AS duplicate_rows,
        count(row_no) FILTER (coalesce(status, '') NOT IN ('submitted', 'processed', 'approved', 'denied', 'pending')
                              AND 'status' IN header_fields) AS invalid_status_rows,
        count(row_no) FILTER (number > 50000 AND list_has_all(header_fields, ['procedure_code', 'amount']))
            AS large_amount_rows
    FROM claim_files LEFT JOIN records USING (file_id)
    WHERE header_fields IS NOT NULL
    GROUP BY file_id
)
SELECT *, concat_ws('; ',
        'Found ' || nullif(duplicate_rows, 0) || ' duplicate claim IDs',
        'Found ' || nullif(invalid_status_rows, 0) || ' records with invalid status',
        'Found ' || nullif(large_amount_rows, 0) || ' procedures with amounts over $50,000') AS violations,
    violations = '' AS is_valid
FROM counts
