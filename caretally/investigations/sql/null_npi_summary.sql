-- uses: stg_encounters
SELECT
    count(*) AS total_encounters,
    count(*) - count(provider_npi) AS remaining_null_npi,
    count(provider_npi) AS filled_npi_count,
    round((100 * remaining_null_npi / nullif(total_encounters, 0))::DECIMAL(38, 8), 2)::DOUBLE
        AS pct_null_remaining,
    'Encounters without an NPI match no employee. Leave them out of provider-level metrics.'
        AS recommendation
FROM stg_encounters
