-- The standard alarms over whatever the enclosing statement calls "points".
WITH alarms(alarm, metric, dimension, period, needed, threshold) AS (VALUES
    ('latency', 'Duration', 'trigger', 300, 3, 240000),
    ('low_volume', 'Invocations', 'trigger', 3600, 2, 10),
    ('failed_tasks', 'FailedTasks', 'etl', 300, 1, 1),
    ('storage_errors', '4xxErrors', 'data', 300, 2, 10),
    ('cost', 'EstimatedCharges', 'USD', 86400, 1, 100),
    ('trigger_errors', 'Errors', 'trigger', 300, 2, 1),
    ('validator_errors', 'Errors', 'validator', 300, 2, 1)
), filled AS (
    SELECT deployment, alarm, period, (floor(epoch(ts) / period) * period)::BIGINT AS start,
        CASE alarm WHEN 'latency' THEN sum(metric_value)::DOUBLE / count(*) WHEN 'cost' THEN max(metric_value)
            ELSE sum(metric_value) END AS statistic
    FROM points JOIN alarms USING (metric, dimension)
    WHERE metric_value IS NOT NULL AND ts < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    GROUP BY deployment, alarm, period, start
), grid AS (
    SELECT deployment, alarm, unnest(range(min(start), epoch(DATE '2024-06-01')::BIGINT, period)) AS start
    FROM filled GROUP BY deployment, alarm, period
), judged AS (
    SELECT deployment, alarm, start, alarms.period, needed, statistic, CASE
        WHEN alarm = 'latency' THEN coalesce(statistic > threshold, false)
        WHEN alarm = 'low_volume' THEN coalesce(statistic < threshold, true)
        WHEN alarm IN ('storage_errors', 'cost') THEN statistic > threshold
        ELSE statistic >= threshold
    END AS breach
    FROM grid JOIN alarms USING (alarm) LEFT JOIN filled USING (deployment, alarm, start)
)
SELECT deployment, alarm, to_timestamp(start) AS bin_start, to_timestamp(start + period) AS bin_end, statistic,
    CASE WHEN count(breach) OVER latest < needed THEN 'INSUFFICIENT_DATA'
        WHEN bool_and(breach) OVER latest THEN 'ALARM' ELSE 'OK' END AS alarm_state
FROM judged
WINDOW latest AS (PARTITION BY deployment, alarm ORDER BY start ROWS needed - 1 PRECEDING)
