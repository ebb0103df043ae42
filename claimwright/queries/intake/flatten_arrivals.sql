WITH events AS (
    SELECT DISTINCT event_id, sent_at, if(json_valid(payload), payload, '{}') -> '$.Records[*]' AS records
    FROM arrival_events
), records AS (
    SELECT event_id, sent_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM events
), members AS (
    SELECT event_id, record_no, sent_at,
        record ->> '$.s3.bucket.name' AS bucket, record ->> '$.s3.object.key' AS key,
        CASE WHEN json_type(record, '$.s3.object.size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.s3.object.size' AS BIGINT) END AS size,
        bucket IS NOT NULL AND key IS NOT NULL AND size IS NOT NULL AS sound
    FROM records
)
SELECT event_id, record_no::INT AS record_no, sent_at, if(sound, bucket, NULL) AS bucket_name,
    if(sound, key, NULL) AS object_key, if(sound, size, NULL) AS size_bytes, if(sound, NULL, 'bad_record') AS problem
FROM members
UNION ALL
SELECT event_id, 0, sent_at, NULL, NULL, NULL, 'no_records' FROM events WHERE len(records) = 0
