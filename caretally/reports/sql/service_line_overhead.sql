-- uses: stg_employees, int_cost_per_wrvu, unmatched_employees
WITH pooled AS (
    SELECT
        e.department AS service_line,
        count(*) AS employee_count,
        count(c.employee_key) AS clinician_count,
        count(o.employee_key) AS overhead_count,
        coalesce(sum(c.annual_salary), 0) AS direct,
        coalesce(sum(o.annual_salary), 0) AS indirect,
        coalesce(sum(c.total_wrvu::DECIMAL(26, 2)), 0) AS work
    FROM stg_employees AS e
    LEFT JOIN int_cost_per_wrvu AS c ON c.employee_key = e.employee_key
    LEFT JOIN unmatched_employees AS o
        ON o.employee_key = e.employee_key
        AND o.likely_reason NOT IN ('TERMINATED', 'NEW HIRE (<3 months)')
    GROUP BY e.department
)
SELECT
    service_line,
    employee_count,
    clinician_count,
    overhead_count,
    round((100 * clinician_count / employee_count)::DECIMAL(38, 8), 1)::DOUBLE AS pct_analyzed,
    direct::BIGINT AS clinician_salary,
    indirect::BIGINT AS overhead_salary,
    work::DOUBLE AS total_wrvu,
    round((direct / nullif(work, 0))::DECIMAL(38, 8), 2)::DOUBLE AS direct_cost_per_wrvu,
    round(((direct + indirect) / nullif(work, 0))::DECIMAL(38, 8), 2)::DOUBLE AS loaded_cost_per_wrvu
FROM pooled
