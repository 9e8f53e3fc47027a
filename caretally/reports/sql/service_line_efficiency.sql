-- uses: int_cost_per_wrvu
SELECT
    service_line,
    count(*) AS employee_count,
    round(median(cost_per_wrvu)::DECIMAL(38, 3), 2)::DOUBLE AS median_cost_per_wrvu,
    round(favg(wrvu_per_fte)::DECIMAL(38, 8), 2)::DOUBLE AS avg_wrvu_per_fte,
    count(*) FILTER (cost_per_wrvu < service_line_median_cost_per_wrvu) AS above_avg_count,
    count(*) FILTER (cost_per_wrvu > service_line_median_cost_per_wrvu) AS below_avg_count
FROM int_cost_per_wrvu
GROUP BY ALL
