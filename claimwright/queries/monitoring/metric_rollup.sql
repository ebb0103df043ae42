SELECT deployment, metric, dimension, to_timestamp(floor(epoch(ts) / period_seconds) * period_seconds) AS bin_start,
    period_seconds, count(*) AS samples, sum(metric_value)::DECIMAL(28, 2) AS total,
    min(metric_value) AS minimum, max(metric_value) AS maximum, sum(metric_value)::DOUBLE / count(*) AS average
FROM (SELECT *, if(metric IN ('BucketSizeBytes', 'EstimatedCharges'), 86400, 300) AS period_seconds FROM metric_points)
WHERE metric_value IS NOT NULL
GROUP BY ALL
