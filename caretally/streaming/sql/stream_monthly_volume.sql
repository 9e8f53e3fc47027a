-- uses: latest_encounter_loads
SELECT
    CAST(date_trunc('month', encounter_date) AS DATE) AS encounter_month,
    visit_type,
    encounter_status,
    count(*) AS encounter_count,
    sum(wrvu)::DOUBLE AS total_wrvu,
    round(avg(wrvu)::DECIMAL(38, 8), 2)::DOUBLE AS avg_wrvu_per_encounter
FROM latest_encounter_loads
WHERE visit_type IS NOT NULL
GROUP BY ALL
