SELECT DISTINCT log_id, ts, deployment, component,
    regexp_replace(message, '(CLM|PAT|PRV)[0-9]{5,}', '\1***', 'gi') AS message,
    len(regexp_extract_all(message, '(?i)(CLM|PAT|PRV)[0-9]{5,}'))::INT AS masked_ids
FROM log_records
