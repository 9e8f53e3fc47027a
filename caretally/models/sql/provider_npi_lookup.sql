-- uses: cleaned_encounter_rows
SELECT DISTINCT ON (provider_name)
    provider_name, provider_npi AS known_npi, count(*) AS npi_frequency
FROM cleaned_encounter_rows
WHERE load_row_id IS NULL AND votes AND provider_name IS NOT NULL
GROUP BY provider_name, provider_npi
ORDER BY provider_name, npi_frequency DESC, known_npi
