WITH listed AS (
    SELECT bucket_name, object_key, size_bytes, min(arrived_at) AS listed_at
    FROM claim_files JOIN {{admit_files}} USING (file_id) WHERE admitted GROUP BY ALL
), announced AS (
    SELECT bucket_name, object_key, size_bytes, min(sent_at) AS announced_at
    FROM {{judged_arrivals}} WHERE outcome = 'STARTED' GROUP BY ALL
)
SELECT bucket_name, object_key, size_bytes, coalesce(listed_at, announced_at) AS first_seen,
    if(listed_at IS NULL, 'never_listed', 'never_announced') AS finding
FROM listed FULL JOIN announced USING (bucket_name, object_key, size_bytes)
WHERE listed_at IS NULL OR announced_at IS NULL
