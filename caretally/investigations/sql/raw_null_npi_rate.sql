SELECT
    count(*) AS total_encounters,
    count(*) - count(provider_npi) AS null_npi_count,
    round((100 * null_npi_count / nullif(total_encounters, 0))::DECIMAL(38, 8), 2)::DOUBLE
        AS pct_null
FROM raw_encounters
