-- uses: int_encounter_volume
SELECT
    v.encounter_month,
    v.visit_type,
    v.encounter_count AS completed_visits,
    v.total_wrvu,
    v.avg_wrvu_per_encounter,
    round((100 * v.encounter_count / sum(peer.encounter_count))::DECIMAL(38, 8), 2)::DOUBLE
        AS pct_of_month_visits,
    v.cumulative_completed_count AS cumulative_visits_by_type,
    count(*) FILTER (
        (-peer.encounter_count, peer.visit_type) <= (-v.encounter_count, v.visit_type)
    ) AS rank_in_month
FROM int_encounter_volume AS v
JOIN int_encounter_volume AS peer USING (encounter_month, encounter_status)
WHERE encounter_status = 'COMPLETED'
GROUP BY 1, 2, 3, 4, 5, 7
