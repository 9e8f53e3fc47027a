-- uses: quality_checks_employees, quality_checks_encounters
-- uses: quality_checks_intermediate, quality_checks_mart
SELECT suite, check_name, issue_count, ends_with(check_name, 'total_records') AS informational
FROM (
    SELECT 'quality_checks_employees' AS suite, * FROM quality_checks_employees
    UNION ALL SELECT 'quality_checks_encounters', * FROM quality_checks_encounters
    UNION ALL SELECT 'quality_checks_intermediate', * FROM quality_checks_intermediate
    UNION ALL SELECT 'quality_checks_mart', * FROM quality_checks_mart
)
WHERE issue_count > 0
