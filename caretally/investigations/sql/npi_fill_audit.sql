-- uses: provider_npi_lookup
SELECT
    provider_name,
    count(*) AS row_count,
    count(*) FILTER (NOT votes) AS null_rows,
    row_count - null_rows - count(provider_npi) AS junk_rows,
    max(known_npi) AS filled_npi,
    nullif(count(*) FILTER (provider_npi = known_npi), 0) AS supporting_rows
FROM cleaned_encounter_rows
LEFT JOIN provider_npi_lookup USING (provider_name)
WHERE load_row_id IS NULL
GROUP BY provider_name
HAVING count(provider_npi) < row_count
