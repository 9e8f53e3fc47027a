-- uses: relation_sizes
SELECT relation, if(relation SIMILAR TO '(int|mart)_.*', 'table', 'view') AS materialization,
    row_count
FROM (
    FROM relation_sizes WHERE NOT starts_with(relation, 'raw_')
    UNION ALL
    VALUES
        ('quality_checks_employees', 21), ('quality_checks_encounters', 18),
        ('quality_checks_intermediate', 21), ('quality_checks_mart', 20)
)
