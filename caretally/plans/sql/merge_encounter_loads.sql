-- uses: stg_encounters, latest_encounter_loads
WITH
stored AS (SELECT * EXCLUDE (encounter_key, loaded_at) FROM stg_encounters),
changed AS (FROM latest_encounter_loads EXCEPT FROM stored)
SELECT *, 'unchanged' AS merge_action
FROM stored ANTI JOIN changed USING (encounter_id, patient_id, encounter_date)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stored USING (encounter_id, patient_id, encounter_date)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (encounter_id, patient_id, encounter_date)
