SELECT diagnosis_code, procedure_code, count(*) AS approx_claims, (sum(count(*)) OVER ())::BIGINT AS total_claims
FROM {{classified_claims}}
WHERE diagnosis_code <> '' AND procedure_code <> ''
GROUP BY diagnosis_code, procedure_code
QUALIFY 1000 * approx_claims >= total_claims
