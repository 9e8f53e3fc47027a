-- uses: ordered_employee_rows
SELECT
    employee_id,
    row_number() OVER timeline AS period_no,
    last_updated AS valid_from,
    lead(last_updated) OVER timeline AS valid_to,
    job_title, department, fte, annual_salary
FROM (
    SELECT *, {'t': job_title, 'd': department, 'f': fte, 's': annual_salary} AS state
    FROM (
        SELECT DISTINCT ON (employee_id, last_updated) *
        FROM ordered_employee_rows
        WHERE last_updated IS NOT NULL
        ORDER BY precedence
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY last_updated)
)
WINDOW timeline AS (PARTITION BY employee_id ORDER BY last_updated)
