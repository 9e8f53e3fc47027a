-- uses: int_cost_per_wrvu
SELECT
    employee_key, full_name, service_line, annual_salary, total_wrvu, cost_per_wrvu,
    service_line_median_cost_per_wrvu, efficiency_ratio, efficiency_category
FROM int_cost_per_wrvu
WHERE cost_per_wrvu < service_line_median_cost_per_wrvu
