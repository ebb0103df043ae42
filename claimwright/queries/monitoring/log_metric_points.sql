WITH lines AS (
    SELECT *, regexp_replace(message, '^\[INFO\] ', '') AS text,
        regexp_extract(text, '^(Processing complete|ETL job completed successfully) in ([0-9]+(\.[0-9]+)?) seconds', 2)
            AS taken,
        replace(regexp_extract(text, '^Processed ([0-9]+(,+[0-9]+)*) records', 1), ',', '') AS digits
    FROM {{distinct_logs}}
)
SELECT log_id, ts, received_at, deployment, 'ErrorCount' AS metric, contains(message, 'ERROR')::DOUBLE AS metric_value
FROM lines WHERE component IN ('trigger', 'validator')
UNION ALL
SELECT log_id, ts, received_at, deployment, 'ProcessingTimeSeconds', taken::DOUBLE
FROM lines WHERE component = 'etl' AND taken <> ''
UNION ALL
SELECT log_id, ts, received_at, deployment, 'RecordsProcessed', digits::DOUBLE
FROM lines WHERE component = 'etl' AND digits <> ''
