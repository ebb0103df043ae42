WITH inputs AS (
    SELECT file_id, count(row_no) AS input_records FROM claim_files FULL JOIN claim_rows USING (file_id) GROUP BY ALL
), claims AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, claim_id) AS copies FROM {{classified_claims}}
)
SELECT file_id, input_records, count(row_no) AS output_records,
    count(DISTINCT claim_id) FILTER (copies > 1) AS duplicate_claims,
    count(*) FILTER (amount > 100000) AS high_amounts,
    sum(amount)::DOUBLE / count(*) AS avg_amount,
    count(*) FILTER (days_since_service < 0) AS future_dates,
    count(*) FILTER (days_since_service > 2555) AS very_old_dates,
    if(output_records = 0, 0,
       100 - (least(20, 100 * duplicate_claims / output_records) + least(10, 100 * future_dates / output_records))
    ) AS quality_score
FROM inputs LEFT JOIN claims USING (file_id)
GROUP BY file_id, input_records
