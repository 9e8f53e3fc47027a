-- uses: stg_employees, stg_encounters
SELECT
    relation,
    row_count,
    last_loaded_at,
    max(received_at) AS last_received_at,
    count(DISTINCT load_row_id) FILTER (coalesce(received_at > last_loaded_at, true))
        AS waiting_rows,
    waiting_rows > 0 AS stale
FROM (
    SELECT 'stg_employees' AS relation, count(*) AS row_count, max(loaded_at) AS last_loaded_at
    FROM stg_employees
    UNION ALL SELECT 'stg_encounters', count(*), max(loaded_at) FROM stg_encounters
)
LEFT JOIN (
    SELECT 'stg_employees' AS relation, load_row_id, received_at FROM employee_loads
    UNION ALL SELECT 'stg_encounters', load_row_id, received_at FROM encounter_loads
) USING (relation)
GROUP BY 1, 2, 3
