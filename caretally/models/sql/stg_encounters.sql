-- uses: filled_encounter_rows
SELECT DISTINCT ON (encounter_id, patient_id, encounter_date)
    encounter_id AS encounter_key,
    * EXCLUDE (load_row_id, received_at),
    TIMESTAMP '2025-01-01 02:00:00' AS loaded_at
FROM filled_encounter_rows
WHERE load_row_id IS NULL
ORDER BY provider_name, provider_npi, department, visit_type, encounter_status, wrvu, charge_amount
