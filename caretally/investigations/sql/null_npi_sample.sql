-- uses: stg_encounters
SELECT * EXCLUDE (encounter_key, department, loaded_at)
FROM stg_encounters
WHERE provider_npi IS NULL
ORDER BY provider_name, encounter_date, encounter_id, patient_id
LIMIT 50
