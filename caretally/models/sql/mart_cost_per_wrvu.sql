-- uses: int_cost_per_wrvu
SELECT
    *,
    ntile(4) OVER by_cost AS cost_per_wrvu_quartile,
    ntile(4) OVER by_output AS wrvu_per_fte_quartile,
    row_number() OVER by_cost AS cost_efficiency_rank,
    row_number() OVER by_output AS productivity_rank,
    round(
        (100 * cost_per_wrvu / nullif(service_line_median_cost_per_wrvu, 0) - 100)::DECIMAL(38, 8),
        2
    )::DOUBLE AS pct_variance_from_median
FROM int_cost_per_wrvu
WINDOW
    by_cost AS (PARTITION BY service_line ORDER BY cost_per_wrvu, employee_key),
    by_output AS (PARTITION BY service_line ORDER BY wrvu_per_fte DESC NULLS FIRST, employee_key)
