WITH RECURSIVE claims AS (
    SELECT claim_id, amount, nullif(upper(trim(replaces_claim_id, ' ')), '') AS parent FROM {{first_claims}}
), descendants AS (
    SELECT claim_id, parent AS root, 1 AS depth
    FROM claims
    WHERE parent IS NOT NULL AND parent NOT IN (SELECT claim_id FROM claims WHERE parent IS NOT NULL)
    UNION ALL
    SELECT claims.claim_id, root, depth + 1 FROM descendants JOIN claims ON claims.parent = descendants.claim_id
)
SELECT own.claim_id,
    CASE WHEN root IS NULL THEN 'cycle' WHEN original.claim_id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome,
    root AS original_claim_id, depth, (own.amount - original.amount)::DECIMAL(10, 2) AS amount_change
FROM claims AS own
LEFT JOIN descendants USING (claim_id)
LEFT JOIN claims AS original ON original.claim_id = root
WHERE own.parent IS NOT NULL
