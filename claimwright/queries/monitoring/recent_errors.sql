SELECT log_id, (row_number() OVER (ORDER BY ts DESC, log_id))::INT AS recency_rank, ts, deployment, component, message
FROM {{distinct_logs}}
WHERE contains(message, 'ERROR')
QUALIFY recency_rank <= 100
