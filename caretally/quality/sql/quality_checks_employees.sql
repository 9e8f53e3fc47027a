-- uses: employee_issue_counts
-- Like the other suites, this is stated without the column that describes each check in words.
SELECT check_name, issue_count, NULL AS statistics FROM employee_issue_counts WHERE stage = 'staged'
UNION ALL
SELECT
    unnest(['annual_salary_statistics', 'fte_statistics', 'active_vs_terminated_count']),
    0,
    unnest([
        format(
            'min={}.00 max={}.00 median={:.2f}',
            min(annual_salary)::BIGINT, max(annual_salary)::BIGINT, median(annual_salary::DOUBLE)
        ),
        format(
            'min={:.2f} max={:.2f} avg={:.2f}', min(fte), max(fte),
            round(avg(fte)::DECIMAL(38, 8), 2)
        ),
        format('Active={} Terminated={}', count(*) - count(termination_date),
            count(termination_date))
    ])
FROM stg_employees
