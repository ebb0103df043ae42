WITH RECURSIVE links AS (
    SELECT nullif(upper(trim(patient_id, ' ')), '') AS a, nullif(upper(trim(prior_patient_id, ' ')), '') AS b
    FROM patient_feed
), edges AS (
    SELECT a, b FROM links WHERE a IS NOT NULL UNION SELECT b, a FROM links WHERE b IS NOT NULL
), reached AS (
    SELECT a AS origin, a AS id FROM edges GROUP BY a HAVING a <= coalesce(min(b), a)
    UNION
    SELECT origin, b FROM reached JOIN edges ON a = id WHERE b > origin
), people AS (
    SELECT id AS patient_id, min(origin) AS person_id FROM reached GROUP BY id
)
SELECT patient_id, person_id, count(*) OVER person AS linked_ids,
    coalesce(sum(patient_total_claims) OVER person, 0)::BIGINT AS person_claims,
    coalesce(sum(patient_total_amount) OVER person, 0)::DECIMAL(20, 2) AS person_amount,
    CASE WHEN person_claims > 10 AND person_amount > 50000 THEN 'High'
        WHEN person_claims > 5 OR person_amount > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score
FROM people LEFT JOIN {{patient_risk_tiers}} USING (patient_id)
WINDOW person AS (PARTITION BY person_id)
