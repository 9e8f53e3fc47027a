-- uses: mart_encounter_volume_trend, clinician_costs
SELECT
    trend_rows AS total_encounters,
    visits::BIGINT AS completed_visits,
    work::DOUBLE AS total_wrvu,
    round((work / visits)::DECIMAL(38, 8), 2)::DOUBLE AS avg_wrvu_per_encounter,
    clinicians AS total_employees,
    round(salary::DECIMAL(38, 8))::DOUBLE AS avg_employee_salary,
    round(cost::DECIMAL(38, 8), 2)::DOUBLE AS avg_cost_per_wrvu
FROM (
    SELECT
        count(*) AS trend_rows,
        sum(completed_visits) AS visits,
        round(sum(total_wrvu::DECIMAL(30, 2))) AS work
    FROM mart_encounter_volume_trend
)
POSITIONAL JOIN (
    SELECT count(*) AS clinicians, avg(annual_salary) AS salary, favg(cost_per_wrvu) AS cost
    FROM clinician_costs
)
