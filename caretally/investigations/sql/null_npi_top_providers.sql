-- uses: missing_npi_counts
SELECT
    row_number() OVER (ORDER BY null_npi_count DESC, provider_name) AS rank,
    provider_name,
    encounter_count,
    null_npi_count,
    pct_null::DOUBLE AS pct_null_for_provider,
    round((100 * null_npi_count / sum(null_npi_count) OVER ())::DECIMAL(38, 8), 2)::DOUBLE
        AS pct_of_total_null_npi
FROM missing_npi_counts
QUALIFY rank <= 10
