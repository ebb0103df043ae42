SELECT file_id, row_no, service_date, diagnosis_code, amount, service_year, service_month, service_quarter,
    days_since_service, diagnosis_category, amount_category
FROM {{classified_claims}}
