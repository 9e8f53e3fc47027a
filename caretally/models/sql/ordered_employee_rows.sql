-- uses: cleaned_employee_rows
-- The cleaned rows that have an id. Among those of one employee, the least precedence wins.
SELECT
    *,
    row_number() OVER (
        PARTITION BY employee_id
        ORDER BY last_updated DESC NULLS FIRST, full_name, npi, job_title, worker_type, department,
            cost_center, fte, annual_salary, hire_date, termination_date, location
    ) AS precedence
FROM cleaned_employee_rows
WHERE employee_id IS NOT NULL
