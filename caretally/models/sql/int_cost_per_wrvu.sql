-- uses: clinician_costs
SELECT
    c.*,
    mean_cost AS service_line_avg_cost_per_wrvu,
    median_cost AS service_line_median_cost_per_wrvu,
    mean_output AS service_line_avg_wrvu_per_fte,
    members AS service_line_employee_count,
    round((cost_per_wrvu / nullif(mean_cost, 0))::DECIMAL(38, 8), 2)::DOUBLE AS efficiency_ratio,
    CASE sign(cost_per_wrvu - median_cost)
        WHEN -1 THEN 'Above Average' WHEN 1 THEN 'Below Average' ELSE 'At Average'
    END AS efficiency_category
FROM clinician_costs AS c
LEFT JOIN (
    SELECT
        service_line,
        round(favg(cost_per_wrvu)::DECIMAL(38, 8), 2)::DOUBLE AS mean_cost,
        round(median(cost_per_wrvu)::DECIMAL(38, 3), 2)::DOUBLE AS median_cost,
        round(favg(wrvu_per_fte)::DECIMAL(38, 8), 2)::DOUBLE AS mean_output,
        count(*) AS members
    FROM clinician_costs
    GROUP BY ALL
) USING (service_line)
