-- uses: mart_encounter_volume_trend
WITH
calendar AS (
    SELECT visit_type,
        unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS encounter_month
    FROM (
        SELECT DISTINCT
            visit_type, min(encounter_month) OVER () AS first, max(encounter_month) OVER () AS last
        FROM mart_encounter_volume_trend
    )
),
series AS (
    SELECT
        encounter_month,
        visit_type,
        coalesce(completed_visits, 0) AS visits,
        sum(completed_visits) OVER (
            PARTITION BY visit_type ORDER BY encounter_month
            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        ) AS recent
    FROM calendar
    LEFT JOIN mart_encounter_volume_trend USING (visit_type, encounter_month)
)
SELECT
    encounter_month,
    visit_type,
    visits AS completed_visits,
    round((recent / 3)::DECIMAL(38, 8), 2)::DOUBLE AS baseline_visits,
    round((300 * visits / recent - 100)::DECIMAL(38, 8), 1)::DOUBLE AS pct_change,
    if(3 * visits > recent, 'UP', 'DOWN') AS direction
FROM series
WHERE recent >= 60 AND 4 * abs(3 * visits - recent) > recent
