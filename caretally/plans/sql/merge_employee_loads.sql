-- uses: stg_employees, stream_current_employees
WITH
stored AS (SELECT * EXCLUDE (employee_key, loaded_at) FROM stg_employees),
changed AS (FROM stream_current_employees EXCEPT FROM stored)
SELECT *, if(employee_id IN (SELECT employee_id FROM stored), 'updated', 'inserted') AS change_type
FROM changed
UNION ALL
SELECT *, 'removed' FROM stored ANTI JOIN stream_current_employees USING (employee_id)
