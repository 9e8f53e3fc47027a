-- uses: int_cost_per_wrvu
SELECT
    service_line,
    efficiency_category,
    count(*) AS employee_count,
    round(avg(annual_salary)::DECIMAL(38, 8))::DOUBLE AS avg_salary,
    round(favg(total_wrvu)::DECIMAL(38, 8))::DOUBLE AS avg_wrvu,
    round(favg(cost_per_wrvu)::DECIMAL(38, 8), 2)::DOUBLE AS avg_cost_per_wrvu
FROM int_cost_per_wrvu
GROUP BY ALL
