SELECT *
FROM (
    SELECT
        encounter_id, count(*) AS encounter_count, count(DISTINCT patient_mrn) AS distinct_patients
    FROM raw_encounters
    GROUP BY ALL
)
WHERE encounter_count >= 2
ORDER BY encounter_count DESC, encounter_id
LIMIT 20
