-- uses: mart_encounter_volume_trend
SELECT
    visit_type,
    sum(completed_visits)::BIGINT AS annual_visits,
    round(favg(avg_wrvu_per_encounter)::DECIMAL(38, 8), 2)::DOUBLE AS avg_wrvu,
    count(*) AS months_of_data
FROM mart_encounter_volume_trend
GROUP BY ALL
