-- uses: clinician_costs
SELECT
    service_line,
    count(*) AS employee_count,
    round(median(wrvu_per_fte)::DECIMAL(38, 3))::DOUBLE AS median_wrvu_per_fte,
    round(favg(wrvu_per_fte)::DECIMAL(38, 8))::DOUBLE AS mean_wrvu_per_fte,
    round(min(wrvu_per_fte)::DECIMAL(38, 2))::DOUBLE AS min_wrvu_per_fte,
    round(max(wrvu_per_fte)::DECIMAL(38, 2))::DOUBLE AS max_wrvu_per_fte,
    round(stddev_samp(wrvu_per_fte)::DECIMAL(38, 8))::DOUBLE AS stddev_wrvu_per_fte
FROM clinician_costs
GROUP BY ALL
