-- uses: mart_encounter_volume_trend, mart_cost_per_wrvu
SELECT 'raw_employees' AS relation, count(*) AS row_count FROM raw_employees
UNION ALL SELECT 'raw_encounters', count(*) FROM raw_encounters
UNION ALL SELECT 'stg_employees', count(*) FROM stg_employees
UNION ALL SELECT 'stg_encounters', count(*) FROM stg_encounters
UNION ALL SELECT 'int_encounter_volume', count(*) FROM int_encounter_volume
UNION ALL SELECT 'int_cost_per_wrvu', count(*) FROM int_cost_per_wrvu
UNION ALL SELECT 'mart_encounter_volume_trend', count(*) FROM mart_encounter_volume_trend
UNION ALL SELECT 'mart_cost_per_wrvu', count(*) FROM mart_cost_per_wrvu
