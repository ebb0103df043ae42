SELECT coalesce(month_label, quarter_label, year_label, 'All') AS period_label,
    coalesce(category, 'All') AS diagnosis_category,
    count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount, count(DISTINCT patient_id) AS unique_patients,
    100 * count(*) FILTER (status = 'DENIED') / nullif(count(*) FILTER (status IN ('APPROVED', 'DENIED')), 0)
        AS denial_pct
FROM (
    SELECT patient_id, amount, status, diagnosis_category AS category, strftime(service_date, '%Y-%m') AS month_label,
        strftime(service_date, '%Y-Q') || service_quarter AS quarter_label, strftime(service_date, '%Y') AS year_label
    FROM {{current_claims}}
)
GROUP BY GROUPING SETS (month_label, quarter_label, year_label, ()), ROLLUP (category)
HAVING count(*) > 0
