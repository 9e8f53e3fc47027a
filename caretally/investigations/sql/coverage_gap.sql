-- uses: stg_employees, clinician_costs
SELECT
    count(*) AS total_employees,
    count(total_wrvu) AS encounter_employees,
    total_employees - encounter_employees AS no_encounter_gap,
    round((100 * no_encounter_gap / nullif(total_employees, 0))::DECIMAL(38, 8), 1)::DOUBLE
        AS pct_no_encounter
FROM stg_employees
LEFT JOIN clinician_costs USING (employee_key)
