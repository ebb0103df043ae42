SELECT claim_id, diagnosis_category, amount_category, amount, count(*) OVER stratum AS stratum_claims,
    stratum_claims / ((stratum_claims + 99) // 100) AS weight
FROM {{current_claims}}
WINDOW stratum AS (PARTITION BY diagnosis_category, amount_category)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit-1:' || claim_id)) <= (stratum_claims + 99) // 100
