SELECT file_id, kind, (row_number() OVER (PARTITION BY file_id, kind ORDER BY row_no))::INT AS finding_no, row_no,
    string_agg(message, '; ' ORDER BY place) AS messages, count(*) OVER (PARTITION BY file_id, kind) AS total_findings
FROM {{row_messages}}
GROUP BY file_id, kind, row_no
QUALIFY finding_no <= 100
