WITH points AS (SELECT * FROM metric_points WHERE received_at <= ts + INTERVAL 10 MINUTES)
SELECT deployment, alarm, bin_start,
    lag(alarm_state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY deployment, alarm ORDER BY bin_start) AS previous_state,
    alarm_state, statistic
FROM {{alarm_states}}
QUALIFY alarm_state <> previous_state
