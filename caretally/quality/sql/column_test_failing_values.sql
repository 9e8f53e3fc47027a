-- uses: declared_column_tests, tested_value_counts
SELECT relation, column_name, test_name, value AS failing_value, row_count
FROM (
    FROM declared_column_tests
    UNION ALL
    VALUES ('stg_employees', 'npi', 'unique', NULL),
        ('stg_encounters', 'encounter_key', 'unique', NULL)
)
JOIN tested_value_counts USING (relation, column_name)
WHERE value IS NOT NULL
    AND (test_name = 'unique' AND row_count > 1 OR NOT list_contains(accepted, value))
