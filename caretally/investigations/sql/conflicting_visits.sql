-- uses: filled_encounter_rows
SELECT
    encounter_id,
    patient_id,
    encounter_date,
    count(*) AS row_count,
    concat_ws(
        ', ',
        if(count(DISTINCT [provider_name]) > 1, 'provider_name', NULL),
        if(count(DISTINCT [provider_npi]) > 1, 'provider_npi', NULL),
        if(count(DISTINCT [department]) > 1, 'department', NULL),
        if(count(DISTINCT [visit_type]) > 1, 'visit_type', NULL),
        if(count(DISTINCT [encounter_status]) > 1, 'encounter_status', NULL),
        if(count(DISTINCT wrvu) > 1, 'wrvu', NULL),
        if(count(DISTINCT charge_amount) > 1, 'charge_amount', NULL)
    ) AS conflicting_columns,
    min(wrvu) AS min_wrvu,
    max(wrvu) AS max_wrvu
FROM filled_encounter_rows
WHERE load_row_id IS NULL
GROUP BY 1, 2, 3
HAVING conflicting_columns <> ''
