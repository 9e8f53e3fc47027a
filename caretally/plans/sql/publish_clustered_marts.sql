-- uses: mart_encounter_volume_trend, mart_cost_per_wrvu
SELECT relation, cluster_value, count(*) AS row_count,
    sum(work::DECIMAL(30, 2))::DOUBLE AS total_wrvu
FROM (
    SELECT
        'mart_encounter_volume_trend' AS relation,
        strftime(encounter_month, '%Y-%m-%d') AS cluster_value,
        total_wrvu AS work
    FROM mart_encounter_volume_trend
    UNION ALL
    SELECT 'mart_cost_per_wrvu', service_line, total_wrvu FROM mart_cost_per_wrvu
)
GROUP BY ALL
