SELECT component, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
    count(*) AS occurrences, count(DISTINCT deployment) AS deployments, min(ts) AS first_seen, max(ts) AS last_seen,
    first(log_id ORDER BY ts, log_id) AS example_log_id
FROM {{distinct_logs}}
WHERE contains(message, 'ERROR')
GROUP BY ALL
