-- uses: mart_cost_per_wrvu, under_compensated, over_compensated, most_cost_efficient
-- uses: service_line_efficiency, service_line_productivity, null_npi_pareto
-- uses: unmatched_employees, unmatched_by_category, unmatched_with_encounters
SELECT
    'mart_cost_per_wrvu' AS report,
    row_number() OVER (ORDER BY service_line, cost_per_wrvu, employee_key) AS list_position,
    employee_key AS row_key
FROM mart_cost_per_wrvu
UNION ALL
SELECT 'under_compensated',
    row_number() OVER (ORDER BY service_line, cost_per_wrvu, employee_key), employee_key
FROM under_compensated
UNION ALL
SELECT 'over_compensated',
    row_number() OVER (ORDER BY service_line, cost_efficiency_rank, employee_key), employee_key
FROM over_compensated
UNION ALL
SELECT 'most_cost_efficient',
    row_number() OVER (ORDER BY cost_efficiency_rank, employee_key), employee_key
FROM most_cost_efficient
UNION ALL
SELECT 'service_line_efficiency',
    row_number() OVER (ORDER BY median_cost_per_wrvu, service_line), service_line
FROM service_line_efficiency
UNION ALL
SELECT 'service_line_productivity',
    row_number() OVER (ORDER BY median_wrvu_per_fte DESC NULLS FIRST, service_line), service_line
FROM service_line_productivity
UNION ALL
SELECT 'unmatched_employees',
    row_number() OVER (ORDER BY department, hire_date DESC NULLS FIRST, employee_key), employee_key
FROM unmatched_employees
UNION ALL
SELECT 'unmatched_by_category', row_number() OVER (ORDER BY employee_count DESC, category), category
FROM unmatched_by_category
UNION ALL
SELECT 'unmatched_with_encounters',
    row_number() OVER (ORDER BY total_encounters DESC, employee_key), employee_key
FROM unmatched_with_encounters
UNION ALL
SELECT 'null_npi_pareto',
    row_number() OVER (ORDER BY null_npi_count DESC, provider_name), provider_name
FROM null_npi_pareto
