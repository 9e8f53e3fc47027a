-- uses: mart_cost_per_wrvu
-- One row of figures on the cost mart, which holds all columns of the intermediate table too.
SELECT
    count(*) AS clinicians,
    count(*) - count(employee_key) AS cost_per_wrvu_employee_key_null,
    count(*) - count(cost_per_wrvu) AS cost_per_wrvu_null,
    count(*) FILTER (cost_per_wrvu < 0) AS cost_per_wrvu_negative,
    count(*) FILTER (efficiency_ratio <= 0) AS low_ratios,
    count(*) FILTER (efficiency_category NOT IN ('Above Average', 'Below Average', 'At Average'))
        AS unexpected_efficiency_category,
    count(*) FILTER (cost_per_wrvu_quartile NOT BETWEEN 1 AND 4) AS cost_per_wrvu_quartile_invalid,
    count(*) FILTER (wrvu_per_fte_quartile NOT BETWEEN 1 AND 4) AS wrvu_per_fte_quartile_invalid,
    count(*) FILTER (abs(wrvu_per_fte - total_wrvu / nullif(fte, 0)) > 0.0051)
        AS wrvu_per_fte_consistency,
    count(*) FILTER (abs(cost_per_wrvu - annual_salary / nullif(total_wrvu, 0)) > 0.0051)
        AS cost_per_wrvu_calculation_consistency,
    min(cost_per_wrvu) AS low,
    max(cost_per_wrvu) AS high,
    round(median(cost_per_wrvu)::DECIMAL(38, 3), 2) AS middle
FROM mart_cost_per_wrvu
