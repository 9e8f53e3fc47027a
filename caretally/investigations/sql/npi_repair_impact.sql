-- uses: clinician_costs
WITH
repaired AS (
    SELECT
        encounter_id, patient_mrn, encounter_date, digits,
        trim(provider_name, ' ') AS name,
        CASE WHEN regexp_full_match(digits, '[+-]?0*[0-9]{1,38}')
            THEN CAST(TRY_CAST(digits AS HUGEINT) AS VARCHAR)
        END AS own_npi,
        trim(department, ' ') AS place,
        upper(trim(visit_type, ' ')) AS kind,
        upper(trim(encounter_status, ' ')) AS status,
        greatest(wrvu, 0) AS work
    FROM (
        SELECT *, regexp_replace(provider_npi, '[.] *0 *$|[ .]', '', 'g') AS digits
        FROM raw_encounters
    )
),
usual AS (
    SELECT DISTINCT ON (name) name, own_npi AS usual_npi
    FROM repaired
    WHERE digits IS NOT NULL
    GROUP BY name, own_npi
    ORDER BY count(*) DESC, own_npi
),
visits AS (
    SELECT DISTINCT ON (encounter_id, patient_mrn, encounter_date)
        coalesce(own_npi, usual_npi) AS npi, status, work
    FROM repaired
    LEFT JOIN usual USING (name)
    WHERE encounter_id || patient_mrn || encounter_date IS NOT NULL
    ORDER BY name, npi, place, kind, status, work
)
SELECT
    employee_key,
    coalesce(c.total_wrvu, 0) AS total_wrvu,
    c.cost_per_wrvu,
    coalesce(work, 0)::DOUBLE AS repaired_total_wrvu,
    round((person.annual_salary / nullif(work, 0))::DECIMAL(38, 8), 2)::DOUBLE
        AS repaired_cost_per_wrvu,
    (coalesce(work, 0) - coalesce(c.total_wrvu, 0)::DECIMAL(30, 2))::DOUBLE AS recovered_wrvu
FROM stg_employees AS person
LEFT JOIN clinician_costs AS c USING (employee_key)
LEFT JOIN (SELECT npi, sum(work) AS work FROM visits WHERE status = 'COMPLETED' GROUP BY npi)
    USING (npi)
WHERE recovered_wrvu <> 0
