WITH judged AS (
    SELECT *, CASE
        WHEN NOT regexp_matches(lower(object_key), '\.(csv|json|parquet|txt)$') THEN 'suffix'
        WHEN size_bytes NOT BETWEEN 1024 AND 10737418240 THEN 'size'
        WHEN NOT regexp_matches(lower(object_key), 'claims|healthcare') THEN 'path'
    END AS reject_reason
    FROM claim_files
)
SELECT file_id, reject_reason IS NULL AS admitted, reject_reason, starts_with(object_key, 'claims/') AS watched
FROM judged
