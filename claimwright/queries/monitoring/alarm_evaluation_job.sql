WITH points AS (SELECT * FROM metric_points)
SELECT deployment, alarm, bin_start, statistic, alarm_state FROM {{alarm_states}}
