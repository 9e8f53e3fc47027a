-- uses: ordered_employee_rows
SELECT * EXCLUDE (load_row_id, precedence)
FROM ordered_employee_rows
WHERE precedence = 1 AND fte IS NOT NULL
