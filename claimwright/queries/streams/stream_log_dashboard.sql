SELECT deployment, component, bin_start, 'error_lines' AS figure, error_lines::DOUBLE AS value
FROM {{errors_per_5m}}
UNION ALL
SELECT deployment, component, bin_start,
    unnest(['reports', 'avg_ms', 'max_ms', 'min_ms']), unnest([reports, avg_ms, max_ms, min_ms])
FROM {{duration_per_5m}}
UNION ALL
SELECT deployment, component, hour_start, unnest(['log_lines', 'records']), unnest([log_lines, records])
FROM {{volume_per_hour}}
UNION ALL
SELECT deployment, component, bin_start,
    unnest(['runs', 'avg_seconds', 'max_seconds', 'min_seconds']), unnest([runs, avg_seconds, max_seconds, min_seconds])
FROM {{runtime_per_5m}}
