-- The last loaded clean record of each claim.
SELECT * FROM {{classified_claims}}
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, file_id DESC, row_no DESC) = 1
