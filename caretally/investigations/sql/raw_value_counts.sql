SELECT
    if(grouping(visit_type) = 0, 'visit_type', 'encounter_status') AS column_name,
    coalesce(visit_type, encounter_status) AS raw_value,
    count(*) AS row_count
FROM raw_encounters
GROUP BY GROUPING SETS ((visit_type), (encounter_status))
