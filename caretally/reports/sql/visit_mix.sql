-- uses: mart_encounter_volume_trend
SELECT
    encounter_month, visit_type, completed_visits, pct_of_month_visits,
    row_number() OVER (ORDER BY encounter_month, completed_visits DESC, visit_type) AS list_position
FROM mart_encounter_volume_trend
