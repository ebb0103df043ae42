SELECT file_id, row_no, claims.patient_id, service_date, amount,
    if(count(record_id) = 0, 'unknown_patient', 'outside_cover') AS reason,
    max(cover_end) FILTER (cover_start <= cover_end AND cover_end < service_date) AS last_covered
FROM {{classified_claims}} AS claims
LEFT JOIN patient_feed AS feed ON nullif(upper(trim(feed.patient_id, ' ')), '') = claims.patient_id
GROUP BY file_id, row_no, claims.patient_id, service_date, amount
HAVING count(*) FILTER (service_date BETWEEN cover_start AND coalesce(cover_end, 'infinity')) = 0
