-- One row per error or warning of a record.
WITH checked AS (
    SELECT * FROM {{claim_values}} LEFT JOIN claim_files USING (file_id)
    WHERE header_fields IS NULL OR list_contains(header_fields, field)
)
SELECT file_id, row_no, 'error' AS kind, position AS place, 'Missing required field: ' || field AS message
FROM checked WHERE value IS NULL
UNION ALL
SELECT file_id, row_no, 'error', 10 + position, 'Invalid format for ' || field || ': ' || value
FROM checked WHERE NOT well_formed
UNION ALL
SELECT file_id, row_no, 'error', 20, if(number IS NULL, 'Invalid amount format: ' || value, 'Amount must be positive')
FROM checked WHERE field = 'amount' AND value IS NOT NULL AND (number IS NULL OR number <= 0)
UNION ALL
SELECT file_id, row_no, 'error', 30,
    if(day IS NULL, 'Invalid service date: ' || value, 'Service date cannot be in the future')
FROM checked WHERE field = 'service_date' AND value IS NOT NULL AND (day IS NULL OR day > DATE '2024-06-01')
UNION ALL
SELECT file_id, row_no, 'warning', 40, format('High amount detected: ${:,.2f}', number)
FROM checked WHERE field = 'amount' AND number > 100000
