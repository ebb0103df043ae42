SELECT deployment, component, bin_start, count(*) AS error_lines
FROM {{distinct_logs}}
WHERE contains(message, 'ERROR')
GROUP BY ALL
