-- One row per record and claim field, with the field's position and whether it has its format.
SELECT file_id, row_no, day, number, numeral,
    unnest(range(8)) AS position,
    unnest(['claim_id', 'patient_id', 'provider_id', 'service_date',
            'diagnosis_code', 'procedure_code', 'amount', 'status']) AS field,
    unnest([claim_id, patient_id, provider_id, service_date, diagnosis_code, procedure_code, amount, status]) AS value,
    unnest([
        regexp_full_match(claim_id, 'CLM[0-9]{8,12}'),
        regexp_full_match(patient_id, 'PAT[0-9]{6,10}'),
        regexp_full_match(provider_id, 'PRV[0-9]{6,8}'),
        true,
        regexp_full_match(diagnosis_code, '[A-Z][0-9]{2}\.[0-9X]{1,3}'),
        regexp_full_match(procedure_code, '[0-9]{5}'),
        regexp_full_match(amount, '[0-9]+\.[0-9]{2}'),
        true
    ]) AS well_formed
FROM {{typed_claims}}
