-- uses: null_npi_summary
SELECT
    'Provider NPIs that filling could not recover' AS finding,
    'No known NPI in source data' AS issue,
    recommendation,
    remaining_null_npi AS affected_encounters,
    total_encounters
FROM null_npi_summary
