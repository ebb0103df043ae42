SELECT deployment, metric, to_timestamp(floor(epoch(ts) / 300) * 300) AS bin_start,
    count(*) AS samples, sum(metric_value) AS total, max(metric_value) AS maximum
FROM {{log_metric_points}}
GROUP BY ALL
