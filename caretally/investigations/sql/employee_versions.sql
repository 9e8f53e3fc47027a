-- uses: cleaned_employee_rows
SELECT
    employee_id, full_name, fte, annual_salary, last_updated,
    count(employee_id) OVER (PARTITION BY employee_id) AS version_count
FROM cleaned_employee_rows
WHERE load_row_id IS NULL
QUALIFY version_count > 1
