-- uses: clinician_costs
SELECT
    service_line,
    name AS measure_name,
    min(value) AS min_value,
    round(quantile_cont(value, 0.25)::DECIMAL(38, 4), 2)::DOUBLE AS q1,
    round(quantile_cont(value, 0.5)::DECIMAL(38, 4), 2)::DOUBLE AS median,
    round(quantile_cont(value, 0.75)::DECIMAL(38, 4), 2)::DOUBLE AS q3,
    max(value) AS max_value
FROM (UNPIVOT clinician_costs ON cost_per_wrvu, wrvu_per_fte)
GROUP BY ALL
