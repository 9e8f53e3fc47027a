-- uses: stg_employees, merge_encounter_loads
SELECT
    employee_key,
    person.department AS service_line,
    count(DISTINCT encounter_id) AS completed_encounters,
    sum(wrvu)::DOUBLE AS total_wrvu,
    round((sum(wrvu) / nullif(max(fte), 0))::DECIMAL(38, 8), 2)::DOUBLE AS wrvu_per_fte,
    round((max(annual_salary) / nullif(sum(wrvu), 0))::DECIMAL(38, 8), 2)::DOUBLE AS cost_per_wrvu
FROM merge_encounter_loads
JOIN stg_employees AS person ON npi = provider_npi
WHERE encounter_status = 'COMPLETED'
GROUP BY ALL
