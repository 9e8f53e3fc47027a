-- uses: mart_encounter_volume_trend
SELECT
    visit_type,
    month_of_year,
    sum(in_season)::BIGINT AS completed_visits,
    count(*) FILTER (in_season > 0) AS years_with_visits,
    round((12 * sum(in_season) / sum(visits))::DECIMAL(38, 8), 2)::DOUBLE AS seasonal_index
FROM (
    SELECT *, if(month(encounter_month) = month_of_year, visits, 0) AS in_season
    FROM (
        SELECT
            visit_type, encounter_month, completed_visits AS visits,
            unnest(generate_series(1, 12)) AS month_of_year
        FROM mart_encounter_volume_trend
    )
)
GROUP BY ALL
