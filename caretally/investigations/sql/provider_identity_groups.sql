-- uses: cleaned_encounter_rows
WITH RECURSIVE
links AS (
    SELECT DISTINCT
        provider_name, if(regexp_full_match(provider_npi, '[0-9]{10}'), provider_npi, NULL) AS npi
    FROM cleaned_encounter_rows
    WHERE load_row_id IS NULL AND provider_name <> ''
),
neighbours AS (
    SELECT DISTINCT a.npi, b.npi AS neighbour FROM links AS a JOIN links AS b USING (provider_name)
),
reached (npi, other) AS (
    SELECT npi, npi FROM links
    UNION
    SELECT reached.npi, neighbour FROM reached JOIN neighbours ON other = neighbours.npi
)
SELECT
    provider_name,
    min(other) AS group_npi,
    if(group_npi IS NULL, 1, count(*) OVER (PARTITION BY group_npi)) AS names_in_group,
    count(DISTINCT other) AS npis_in_group
FROM links
LEFT JOIN reached USING (npi)
GROUP BY provider_name
