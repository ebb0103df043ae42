WITH requests AS (
    SELECT DISTINCT request_id, if(json_valid(payload), payload, '{}') AS body FROM validation_requests
), members AS (
    SELECT request_id, body ->> '$.bucket' AS bucket, body ->> '$.key' AS key,
        body ->> '$.Records[0].Sns.Message' AS message,
        if(json_valid(message), message, '{}') ->> '$.input_file' AS address
    FROM requests
)
SELECT request_id,
    CASE WHEN NOT json_valid(message) THEN 'unresolved'
        WHEN address LIKE 's3://%/%' THEN 'wrapped'
        WHEN address LIKE 's3://%' OR bucket IS NULL OR key IS NULL THEN 'unresolved'
        ELSE 'direct' END AS origin,
    CASE origin WHEN 'wrapped' THEN split_part(address, '/', 3) WHEN 'direct' THEN bucket END AS bucket_name,
    CASE origin WHEN 'wrapped' THEN regexp_replace(address, '^s3://[^/]*/', '') WHEN 'direct' THEN key END AS object_key
FROM members
