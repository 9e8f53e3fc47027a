-- uses: int_encounter_volume
SELECT
    visit_type,
    encounter_status,
    sum(encounter_count)::BIGINT AS visits,
    sum(avg_wrvu_per_encounter::DECIMAL(18, 2))::DOUBLE / count(*) AS avg_wrvu
FROM int_encounter_volume
GROUP BY ALL
