WITH numbered AS (
    SELECT claim_id, status, loaded_at,
        row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at, file_id, row_no) AS place,
        row_number() OVER (PARTITION BY claim_id, status ORDER BY loaded_at, file_id, row_no) AS place_in_status
    FROM {{classified_claims}}
), steps AS (
    SELECT claim_id, status, min(place) AS first_place, min(loaded_at) AS valid_from, count(*) AS records
    FROM numbered
    GROUP BY claim_id, status, place - place_in_status
)
SELECT claim_id, (row_number() OVER claim)::INT AS step_no, status, lag(status) OVER claim AS previous_status,
    valid_from, lead(valid_from) OVER claim AS valid_to, valid_to IS NULL AS is_current, records
FROM steps
WINDOW claim AS (PARTITION BY claim_id ORDER BY first_place)
