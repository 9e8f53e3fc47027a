-- uses: missing_npi_counts
SELECT
    provider_name,
    null_npi_count,
    total_null_npi,
    round((100 * null_npi_count / total_null_npi)::DECIMAL(38, 8), 2)::DOUBLE AS pct_of_total_null,
    round((100 * so_far / total_null_npi)::DECIMAL(38, 8), 2)::DOUBLE AS cumulative_pct
FROM (
    SELECT
        *,
        CAST(sum(null_npi_count) OVER () AS BIGINT) AS total_null_npi,
        sum(null_npi_count) OVER (ORDER BY null_npi_count DESC) AS so_far
    FROM missing_npi_counts
)
