-- uses: stg_encounters
SELECT
    visit_type,
    count(*) FILTER (encounter_status = 'COMPLETED') AS completed,
    count(*) FILTER (encounter_status = 'CANCELLED') AS cancelled,
    count(*) FILTER (encounter_status = 'NO-SHOW') AS no_show,
    count(*) AS total,
    round((100 * cancelled / total)::DECIMAL(38, 8), 1)::DOUBLE AS pct_cancelled,
    round((100 * no_show / total)::DECIMAL(38, 8), 1)::DOUBLE AS pct_no_show
FROM stg_encounters
WHERE visit_type IS NOT NULL
GROUP BY visit_type
