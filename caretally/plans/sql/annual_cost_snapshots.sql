-- uses: stg_employees, completed_encounters
WITH
costs AS (
    SELECT
        year(encounter_date) AS snapshot_year,
        employee_key,
        person.department AS service_line,
        sum(wrvu)::DOUBLE AS total_wrvu,
        round((max(annual_salary) / nullif(sum(wrvu), 0))::DECIMAL(38, 8), 2)::DOUBLE
            AS cost_per_wrvu
    FROM completed_encounters
    JOIN stg_employees AS person ON npi = provider_npi
    GROUP BY ALL
)
SELECT
    c.*,
    round(
        (median(c.cost_per_wrvu) FILTER (c.service_line IS NOT NULL) OVER peers)::DECIMAL(38, 3), 2
    )::DOUBLE AS service_line_median_cost_per_wrvu,
    CASE sign(c.cost_per_wrvu - service_line_median_cost_per_wrvu)
        WHEN -1 THEN 'Above Average' WHEN 1 THEN 'Below Average' ELSE 'At Average'
    END AS efficiency_category,
    row_number() OVER (peers ORDER BY c.cost_per_wrvu, c.employee_key) AS cost_efficiency_rank,
    earlier.cost_per_wrvu AS prior_year_cost_per_wrvu,
    round(
        (100 * c.cost_per_wrvu / nullif(earlier.cost_per_wrvu, 0) - 100)::DECIMAL(38, 8), 1
    )::DOUBLE AS pct_cost_change
FROM costs AS c
LEFT JOIN costs AS earlier
    ON earlier.employee_key = c.employee_key AND earlier.snapshot_year = c.snapshot_year - 1
WINDOW peers AS (PARTITION BY c.snapshot_year, c.service_line)
