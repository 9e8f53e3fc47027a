-- uses: cleaned_encounter_rows, provider_npi_lookup
-- The cleaned rows that identify a visit, with missing NPIs filled in.
SELECT c.* EXCLUDE (votes) REPLACE (coalesce(c.provider_npi, k.known_npi) AS provider_npi)
FROM cleaned_encounter_rows AS c
LEFT JOIN provider_npi_lookup AS k ON c.provider_name = k.provider_name
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
