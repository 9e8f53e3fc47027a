-- uses: mart_cost_per_wrvu
SELECT
    employee_key, full_name, service_line, annual_salary, total_wrvu, cost_per_wrvu,
    service_line_median_cost_per_wrvu, pct_variance_from_median, efficiency_category,
    row_number() OVER (ORDER BY service_line, cost_efficiency_rank) AS list_position
FROM mart_cost_per_wrvu
