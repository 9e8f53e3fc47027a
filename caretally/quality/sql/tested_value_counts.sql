-- uses: mart_encounter_volume_trend, mart_cost_per_wrvu
-- How often each value occurs in each tested column, with values as text.
WITH documents AS (
    SELECT 'raw_employees' AS relation, to_json({'employee_id': employee_id}) AS document
    FROM raw_employees
    UNION ALL SELECT 'raw_encounters',
        to_json(struct_pack(encounter_id, patient_mrn, encounter_date))
    FROM raw_encounters
    UNION ALL SELECT 'stg_employees', to_json(t) FROM stg_employees AS t
    UNION ALL SELECT
        'stg_encounters',
        to_json(struct_pack(encounter_key, encounter_id, patient_id, encounter_date))
    FROM stg_encounters
    UNION ALL SELECT 'int_encounter_volume', to_json(t) FROM int_encounter_volume AS t
    UNION ALL SELECT 'int_cost_per_wrvu', to_json(t) FROM int_cost_per_wrvu AS t
    UNION ALL SELECT 'mart_encounter_volume_trend', to_json(t) FROM mart_encounter_volume_trend AS t
    UNION ALL SELECT 'mart_cost_per_wrvu', to_json(t) FROM mart_cost_per_wrvu AS t
)
SELECT relation, column_name, document ->> column_name AS value, count(*) AS row_count
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
GROUP BY ALL
