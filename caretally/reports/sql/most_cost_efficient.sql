-- uses: mart_cost_per_wrvu
SELECT
    employee_key, full_name, service_line, annual_salary, total_wrvu, cost_per_wrvu,
    efficiency_ratio, cost_efficiency_rank
FROM mart_cost_per_wrvu
WHERE cost_efficiency_rank <= 10
