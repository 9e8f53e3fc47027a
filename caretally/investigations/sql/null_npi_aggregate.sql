-- uses: missing_npi_counts
SELECT
    count(provider_name) AS num_providers_with_null,
    coalesce(sum(null_npi_count), 0)::BIGINT AS total_null_npi,
    sum(pct_null)::DOUBLE AS sum_of_pct_null,
    round(
        (100 * sum(null_npi_count) / (SELECT count(*) FROM stg_encounters))::DECIMAL(38, 8), 2
    )::DOUBLE AS pct_of_all_encounters
FROM missing_npi_counts
