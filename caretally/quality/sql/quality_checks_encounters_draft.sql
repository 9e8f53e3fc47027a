-- uses: quality_checks_encounters
SELECT * FROM quality_checks_encounters WHERE NOT starts_with(check_name, 'unexpected_')
UNION ALL
SELECT
    unnest([
        'unexpected_encounter_status', 'unexpected_visit_type', 'wrvu_data_type_check',
        'charge_amount_data_type_check'
    ]),
    unnest([
        count(*) FILTER (encounter_status NOT IN ('COMPLETED', 'CANCELLED', 'NO-SHOW', 'PENDING')),
        count(*)
            FILTER (visit_type NOT IN ('OFFICE', 'TELEHEALTH', 'ED', 'INPATIENT', 'PROCEDURE')),
        0, 0
    ]),
    NULL
FROM stg_encounters
