-- uses: mart_encounter_volume_trend
SELECT
    encounter_month,
    visit_type,
    completed_visits,
    sum(if(back < month(encounter_month), visits, 0))::BIGINT AS ytd_visits,
    sum(if(back = 12, visits, 0))::BIGINT AS prior_year_visits,
    sum(if(back BETWEEN 12 AND 11 + month(encounter_month), visits, 0))::BIGINT
        AS prior_year_ytd_visits,
    round((100 * completed_visits / nullif(prior_year_visits, 0) - 100)::DECIMAL(38, 8), 1)::DOUBLE
        AS pct_change
FROM (
    SELECT
        t.*,
        other.completed_visits AS visits,
        date_diff('month', other.encounter_month, t.encounter_month) AS back
    FROM mart_encounter_volume_trend AS t
    JOIN mart_encounter_volume_trend AS other USING (visit_type)
)
WHERE back >= 0
GROUP BY 1, 2, 3
