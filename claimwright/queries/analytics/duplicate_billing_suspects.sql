SELECT claim_id, first(claim_id) OVER in_order AS original_claim_id, amount,
    amount = first(amount) OVER in_order AS same_amount, count(*) OVER in_order AS group_size
FROM {{first_claims}}
WHERE procedure_code <> '' AND coalesce(trim(replaces_claim_id, ' '), '') = ''
WINDOW in_order AS (
    PARTITION BY patient_id, provider_id, service_date, procedure_code ORDER BY loaded_at, file_id, row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY claim_id <> original_claim_id
