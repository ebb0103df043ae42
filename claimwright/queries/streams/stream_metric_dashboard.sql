SELECT * FROM {{metric_rollup}}
