-- uses: missing_npi_counts
SELECT
    provider_name,
    null_npi_count AS encounter_count,
    null_npi_count,
    100::DOUBLE AS pct_null,
    'No known NPI in source data' AS reason
FROM missing_npi_counts
