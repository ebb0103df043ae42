WITH ids AS (
    SELECT file_id, claim_id, count(*) OVER (PARTITION BY file_id) AS size
    FROM {{classified_claims}}
    GROUP BY file_id, claim_id
    QUALIFY size >= 10
)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, count(*) AS shared_claims,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM ids AS a JOIN ids AS b ON a.claim_id = b.claim_id AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
