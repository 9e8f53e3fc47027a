-- uses: stg_employees, completed_encounters
SELECT
    employee_key,
    full_name,
    department AS service_line,
    annual_salary,
    fte,
    ids AS completed_encounters,
    work::DOUBLE AS total_wrvu,
    round((work / nullif(fte, 0))::DECIMAL(38, 8), 2)::DOUBLE AS wrvu_per_fte,
    round((annual_salary / nullif(work, 0))::DECIMAL(38, 8), 2)::DOUBLE AS cost_per_wrvu
FROM stg_employees
JOIN (
    SELECT provider_npi AS npi, count(DISTINCT encounter_id) AS ids, sum(wrvu) AS work
    FROM completed_encounters
    GROUP BY ALL
) USING (npi)
