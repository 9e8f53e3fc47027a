-- uses: mart_encounter_volume_trend
SELECT
    t.encounter_month,
    t.visit_type,
    t.completed_visits,
    earlier.completed_visits AS prev_month,
    round((100 * t.completed_visits / prev_month - 100)::DECIMAL(38, 8), 1)::DOUBLE AS pct_growth
FROM mart_encounter_volume_trend AS t
ASOF LEFT JOIN mart_encounter_volume_trend AS earlier
    ON t.visit_type = earlier.visit_type AND t.encounter_month > earlier.encounter_month
