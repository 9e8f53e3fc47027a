-- uses: unmatched_employees
SELECT
    employee_key, full_name, hire_date, termination_date,
    DATE '2024-12-31' - hire_date AS days_employed,
    termination_date - hire_date AS employment_duration_days,
    department, job_title, annual_salary, fte
FROM unmatched_employees
