-- uses: ordered_employee_rows
SELECT
    employee_id AS employee_key,
    * EXCLUDE (load_row_id, precedence),
    TIMESTAMP '2025-01-01 02:00:00' AS loaded_at
FROM ordered_employee_rows
WHERE load_row_id IS NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY employee_id) AND fte IS NOT NULL
