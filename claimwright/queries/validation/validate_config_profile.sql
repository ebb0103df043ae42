WITH findings AS (
    SELECT file_id, row_no, value, unnest(if(value IS NULL, ['missing_' || field], [
        CASE WHEN NOT well_formed THEN 'format_' || field END,
        CASE WHEN field = 'amount' AND (number BETWEEN 0.01 AND 1000000) IS NOT TRUE THEN 'amount_range' END,
        CASE WHEN field = 'amount' AND number > 50000 THEN 'amount_warning' END,
        CASE WHEN field = 'service_date' AND (day BETWEEN '2014-06-01' AND '2024-07-01') IS NOT TRUE
            THEN 'date_range' END,
        CASE WHEN field = 'status'
            AND value NOT IN ('submitted', 'processed', 'approved', 'denied', 'pending', 'cancelled')
            THEN 'status_value' END
    ])) AS rule_name
    FROM {{claim_values}}
)
SELECT file_id, row_no, rule_name, if(rule_name = 'amount_warning', 'warning', 'error') AS severity, value AS raw_value
FROM findings WHERE rule_name IS NOT NULL
