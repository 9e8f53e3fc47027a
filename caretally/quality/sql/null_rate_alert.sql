SELECT
    relation,
    name AS column_name,
    row_count,
    row_count - value AS null_count,
    null_count / nullif(row_count, 0) AS null_rate,
    10 * null_count > row_count AS alert
FROM (
    UNPIVOT (
        SELECT 'raw_employees' AS relation, count(*) AS row_count, count(COLUMNS(*))
        FROM raw_employees
        UNION ALL BY NAME
        SELECT 'raw_encounters' AS relation, count(*) AS row_count, count(COLUMNS(*))
        FROM raw_encounters
    )
    ON COLUMNS(* EXCLUDE (relation, row_count))
)
