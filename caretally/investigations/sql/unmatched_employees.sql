-- uses: stg_employees, clinician_costs
SELECT
    employee_key, full_name, job_title, worker_type, department, fte, annual_salary, hire_date,
    termination_date,
    coalesce(
        if(termination_date IS NOT NULL, 'TERMINATED', NULL),
        if(hire_date > DATE '2024-09-30', 'NEW HIRE (<3 months)', NULL),
        if(contains(upper(job_title), 'ADMIN'), 'ADMINISTRATIVE', NULL),
        [role FOR role IN ['MANAGER', 'DIRECTOR', 'PHYSICIAN']
            IF contains(upper(job_title), role)][1],
        'OTHER'
    ) AS likely_reason
FROM stg_employees
ANTI JOIN clinician_costs USING (employee_key)
