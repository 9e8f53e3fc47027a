SELECT
    'raw_employees' AS relation, 'employee_id' AS column_name, employee_id AS record_id,
    NULL AS patient_mrn, full_name AS staff_name, last_updated AS record_date
FROM raw_employees
WHERE employee_id IS NULL
UNION ALL
SELECT 'raw_encounters', tested, encounter_id, patient_mrn, provider_name, encounter_date
FROM (
    SELECT
        *,
        unnest(['encounter_id', 'patient_mrn', 'encounter_date']) AS tested,
        unnest([encounter_id, patient_mrn, encounter_date::VARCHAR]) AS value
    FROM raw_encounters
)
WHERE value IS NULL
