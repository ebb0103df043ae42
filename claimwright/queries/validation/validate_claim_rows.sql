SELECT file_id, row_no,
    coalesce(string_agg(message, '; ' ORDER BY place) FILTER (kind = 'error'), '') AS errors,
    coalesce(string_agg(message, '; ' ORDER BY place) FILTER (kind = 'warning'), '') AS warnings,
    (count(*) FILTER (kind = 'error'))::INT AS error_count,
    error_count = 0 AS is_valid
FROM claim_rows LEFT JOIN {{row_messages}} USING (file_id, row_no)
GROUP BY file_id, row_no
