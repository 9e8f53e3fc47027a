-- uses: unmatched_employees
SELECT
    employee_key,
    full_name,
    person.department,
    count(DISTINCT encounter_id) AS total_encounters,
    count(*) - count(provider_npi) AS null_npi_count,
    count(provider_npi) AS npi_filled_count
FROM stg_employees AS person
SEMI JOIN unmatched_employees USING (employee_key)
JOIN stg_encounters ON npi = provider_npi
GROUP BY ALL
