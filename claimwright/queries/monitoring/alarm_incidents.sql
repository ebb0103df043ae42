WITH points AS (SELECT * FROM metric_points), states AS (
    SELECT *, lead(alarm_state) OVER series AS following_state,
        count(*) FILTER (alarm_state <> 'ALARM') OVER series AS calm_bins
    FROM {{alarm_states}}
    WINDOW series AS (PARTITION BY deployment, alarm ORDER BY bin_start)
), incidents AS (
    SELECT deployment, alarm, min(bin_start) AS started_at, max(bin_end) AS ended_at, count(*) AS bins,
        last(following_state ORDER BY bin_start) AS next_state
    FROM states WHERE alarm_state = 'ALARM'
    GROUP BY deployment, alarm, calm_bins
), errors AS (
    SELECT * FROM {{distinct_logs}} WHERE contains(message, 'ERROR')
)
SELECT incidents.*, count(log_id) AS error_lines, first(log_id ORDER BY ts, log_id) AS first_error_log_id
FROM incidents LEFT JOIN errors ON errors.deployment = incidents.deployment AND ts >= started_at AND ts < ended_at
GROUP BY ALL
