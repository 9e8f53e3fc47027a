-- Every HR row of the extract and the loads, cleaned. Rows of the extract have no load_row_id.
SELECT
    employee_id,
    trim(full_name, ' ') AS full_name,
    npi,
    trim(job_title, ' ') AS job_title,
    upper(trim(worker_type, ' ')) AS worker_type,
    trim(department, ' ') AS department,
    trim(cost_center, ' ') AS cost_center,
    fte,
    CASE WHEN regexp_full_match(dollars, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
        THEN TRY_CAST(dollars AS DECIMAL(12, 0))
    END AS annual_salary,
    hire_date,
    termination_date,
    trim(location, ' ') AS location,
    last_updated,
    load_row_id
FROM (
    SELECT *, trim(regexp_replace(annual_salary, '[$,]', '', 'g'), ' ') AS dollars
    FROM (FROM raw_employees UNION ALL BY NAME FROM employee_loads)
)
