-- uses: stg_employees, completed_encounters
SELECT
    3 - grouping(department) - grouping(service_line) - grouping(provider_npi) AS drill_level,
    department,
    service_line,
    provider_npi,
    count(*) AS completed_visits,
    count(DISTINCT patient_id) AS distinct_patients,
    sum(wrvu)::DOUBLE AS total_wrvu,
    sum(charge_amount)::DOUBLE AS total_charges
FROM completed_encounters
LEFT JOIN (
    SELECT DISTINCT ON (npi) npi, department AS service_line
    FROM stg_employees ORDER BY employee_key
) ON npi = provider_npi
GROUP BY ROLLUP (department, service_line, provider_npi)
HAVING count(*) > 0
