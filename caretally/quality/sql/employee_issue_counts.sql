-- uses: stg_employees
-- The counting checks on the raw and on the staged employees. The raw salary is parsed first.
WITH audited AS (
    SELECT 'staged' AS stage, true AS present, * FROM stg_employees
    UNION ALL BY NAME
    SELECT 'raw' AS stage, true AS present, * EXCLUDE (annual_salary) FROM raw_employees
    UNION ALL BY NAME
    SELECT 'raw' AS stage, annual_salary FROM cleaned_employee_rows WHERE load_row_id IS NULL
    UNION ALL BY NAME
    SELECT unnest(['raw', 'staged']) AS stage
)
UNPIVOT (
    SELECT
        stage,
        count(present) AS total_records,
        total_records - count(employee_id) AS employee_id_null,
        total_records - count(full_name) AS full_name_null,
        total_records - count(job_title) AS job_title_null,
        total_records - count(hire_date) AS hire_date_null,
        total_records - count(nullif(department, '')) AS department_null,
        total_records - count(DISTINCT employee_id) AS duplicate_employee_ids,
        count(*) FILTER (regexp_matches(full_name, '^ | $')) AS full_name_trim_check,
        count(*) FILTER (regexp_matches(job_title, '^ | $')) AS job_title_trim_check,
        count(*) FILTER (regexp_matches(department, '^ | $')) AS department_trim_check,
        count(*) FILTER (regexp_matches(cost_center, '^ | $')) AS cost_center_trim_check,
        count(*) FILTER (regexp_matches(location, '^ | $')) AS location_trim_check,
        count(*) FILTER (NOT regexp_full_match(npi, '[0-9]{10}')) AS npi_format_check,
        count(*) FILTER (worker_type NOT IN ('EMPLOYEE', 'CONTINGENT WORKER'))
            AS unexpected_worker_type,
        count(*) FILTER (fte NOT BETWEEN 0 AND 2) AS fte_out_of_range,
        count(*) FILTER (annual_salary < 0) AS annual_salary_negative,
        count(*) FILTER (hire_date > DATE '2024-12-31') AS hire_date_out_of_range,
        count(*) FILTER (termination_date < hire_date) AS termination_before_hire
    FROM audited
    GROUP BY stage
)
ON COLUMNS(* EXCLUDE (stage)) INTO NAME check_name VALUE issue_count
