-- uses: declared_column_tests, tested_value_counts
SELECT
    relation,
    column_name,
    test_name,
    CASE test_name
        WHEN 'not_null' THEN coalesce(max(row_count) FILTER (value IS NULL), 0)
        WHEN 'unique' THEN count(value) FILTER (row_count > 1)
        WHEN 'accepted_values' THEN count(value) FILTER (NOT list_contains(accepted, value))
        WHEN 'not_constant' THEN (count(value) = 1)::BIGINT
    END AS failures,
    failures = 0 AS passed
FROM declared_column_tests
LEFT JOIN tested_value_counts USING (relation, column_name)
GROUP BY relation, column_name, test_name
