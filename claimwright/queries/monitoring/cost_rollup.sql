WITH days AS (
    SELECT deployment, (ts AT TIME ZONE 'UTC')::DATE AS cost_date, max(metric_value) AS daily_cost
    FROM metric_points
    WHERE metric = 'EstimatedCharges' AND dimension = 'USD' AND metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(daily_cost) OVER (same_month ORDER BY cost_date))::DECIMAL(28, 2) AS month_to_date,
    (sum(daily_cost) OVER same_month)::DECIMAL(28, 2) AS monthly_cost
FROM days
WINDOW same_month AS (PARTITION BY deployment, date_trunc('month', cost_date))
