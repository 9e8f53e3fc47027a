-- uses: stg_encounters
SELECT
    if(grouping(visit_type) = 0, 'By Visit Type', 'By Status') AS dimension,
    coalesce(visit_type, encounter_status) AS dimension_value,
    count(*) AS total_encounters,
    count(*) - count(provider_npi) AS null_npi_count,
    round((100 * null_npi_count / total_encounters)::DECIMAL(38, 8), 2)::DOUBLE AS pct_null
FROM stg_encounters
GROUP BY GROUPING SETS ((visit_type), (encounter_status))
