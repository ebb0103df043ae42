-- Announced objects with the outcome of the admission rules.
SELECT *, CASE
    WHEN problem IS NOT NULL THEN 'ERROR'
    WHEN regexp_matches(lower(object_key), '\.(csv|json|parquet|txt)$') AND size_bytes BETWEEN 1024 AND 10737418240
        AND regexp_matches(lower(object_key), 'claims|healthcare') THEN 'STARTED'
    ELSE 'SKIPPED'
END AS outcome
FROM {{flatten_arrivals}}
