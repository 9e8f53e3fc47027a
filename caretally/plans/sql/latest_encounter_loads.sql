-- uses: filled_encounter_rows
SELECT DISTINCT ON (encounter_id, patient_id, encounter_date) * EXCLUDE (load_row_id, received_at)
FROM filled_encounter_rows
WHERE load_row_id IS NOT NULL
ORDER BY received_at DESC, load_row_id DESC
