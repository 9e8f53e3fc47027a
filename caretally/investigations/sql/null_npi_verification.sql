-- uses: stg_encounters
SELECT
    provider_name,
    count(*) AS total_encounters,
    count(*) - count(provider_npi) AS all_null_encounters,
    count(DISTINCT provider_npi) AS distinct_npi_values,
    coalesce(string_agg(DISTINCT provider_npi, ', ' ORDER BY provider_npi), '') AS npi_values
FROM stg_encounters
WHERE provider_name IS NOT NULL
GROUP BY provider_name
HAVING all_null_encounters > 0
