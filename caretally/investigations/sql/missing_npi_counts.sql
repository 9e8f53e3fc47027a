-- uses: stg_encounters
SELECT
    provider_name,
    count(*) AS encounter_count,
    count(*) - count(provider_npi) AS null_npi_count,
    round((100 * null_npi_count / encounter_count)::DECIMAL(38, 8), 2) AS pct_null
FROM stg_encounters
GROUP BY provider_name
HAVING null_npi_count > 0
