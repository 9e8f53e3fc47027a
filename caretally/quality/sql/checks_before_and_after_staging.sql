-- uses: employee_issue_counts, encounter_issue_counts
SELECT
    suite,
    check_name,
    max(issue_count) FILTER (stage = 'raw') AS raw_issues,
    max(issue_count) FILTER (stage = 'staged') AS staged_issues,
    raw_issues - staged_issues AS resolved_issues
FROM (
    SELECT 'quality_checks_employees' AS suite, * FROM employee_issue_counts
    UNION ALL SELECT 'quality_checks_encounters', * FROM encounter_issue_counts
)
GROUP BY suite, check_name
