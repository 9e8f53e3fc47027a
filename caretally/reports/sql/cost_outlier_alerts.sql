-- uses: clinician_costs
SELECT
    employee_key, full_name, service_line, cost_per_wrvu,
    low::DOUBLE AS lower_fence,
    high::DOUBLE AS upper_fence,
    if(cost_per_wrvu < low, 'LOW', 'HIGH') AS direction
FROM clinician_costs
JOIN (
    SELECT
        service_line,
        quantile_cont(cost_per_wrvu, 0.25)::DECIMAL(30, 4) AS q1,
        quantile_cont(cost_per_wrvu, 0.75)::DECIMAL(30, 4) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM clinician_costs
    GROUP BY service_line
) USING (service_line)
WHERE cost_per_wrvu::DECIMAL(30, 2) NOT BETWEEN low AND high
