WITH windows AS (
    SELECT DISTINCT patient_id, service_date, count(*) OVER recent AS window_claims,
        (sum(amount) OVER recent)::DECIMAL(20, 2) AS window_amount,
        CASE WHEN window_claims > 10 AND window_amount > 50000 THEN 'High'
            WHEN window_claims > 5 OR window_amount > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score
    FROM {{current_claims}}
    WINDOW recent AS (PARTITION BY patient_id ORDER BY service_date RANGE INTERVAL 89 DAYS PRECEDING)
)
SELECT *, lag(risk_score) OVER (PARTITION BY patient_id ORDER BY service_date) AS previous_risk_score FROM windows
