-- The first loaded clean record of each claim, with the number of its copies.
SELECT *, count(*) OVER (PARTITION BY claim_id) AS copies FROM {{classified_claims}}
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at, file_id, row_no) = 1
