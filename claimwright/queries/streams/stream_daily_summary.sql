SELECT * EXCLUDE (is_summary) FROM {{daily_summary}}
