-- Every billing row of the extract and the loads, cleaned but with its NPI not yet filled in.
-- Rows of the extract have no load_row_id.
SELECT
    encounter_id,
    patient_mrn AS patient_id,
    trim(provider_name, ' ') AS provider_name,
    CASE WHEN regexp_full_match(digits, '[+-]?0*[0-9]{1,38}')
        THEN CAST(TRY_CAST(digits AS HUGEINT) AS VARCHAR)
    END AS provider_npi,
    encounter_date,
    trim(department, ' ') AS department,
    upper(trim(visit_type, ' ')) AS visit_type,
    upper(trim(encounter_status, ' ')) AS encounter_status,
    CAST(if(wrvu > 0, wrvu, 0) AS DECIMAL(12, 2)) AS wrvu,
    CAST(if(charge_amount > 0, charge_amount, 0) AS DECIMAL(12, 2)) AS charge_amount,
    digits IS NOT NULL AS votes,
    load_row_id,
    received_at
FROM (
    SELECT *, regexp_replace(provider_npi, '[ .]', '', 'g') AS digits
    FROM (FROM raw_encounters UNION ALL BY NAME FROM encounter_loads)
)
