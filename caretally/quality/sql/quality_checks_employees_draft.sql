-- uses: quality_checks_employees
SELECT * FROM quality_checks_employees WHERE check_name <> 'unexpected_worker_type'
UNION ALL
SELECT
    unnest([
        'unexpected_worker_type', 'fte_null_values', 'annual_salary_data_type_check',
        'fte_data_type_check'
    ]),
    unnest([
        count(*) FILTER (worker_type NOT IN ('EMPLOYEE', 'CONTINGENT_WORKER')),
        count(*) - count(fte), 0, 0
    ]),
    NULL
FROM stg_employees
