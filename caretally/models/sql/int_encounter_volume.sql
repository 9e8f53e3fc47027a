-- uses: stg_encounters
-- DuckDB divides in floating point. Here and elsewhere, casting a quotient to eight places before
-- rounding it lets an exact half round away from zero.
SELECT
    CAST(date_trunc('month', encounter_date) AS DATE) AS encounter_month,
    visit_type,
    encounter_status,
    count(*) AS encounter_count,
    sum(wrvu)::DOUBLE AS total_wrvu,
    round(avg(wrvu)::DECIMAL(38, 8), 2)::DOUBLE AS avg_wrvu_per_encounter,
    CAST(
        sum(count(*) FILTER (encounter_status = 'COMPLETED'))
            OVER (PARTITION BY visit_type ORDER BY encounter_month)
        AS BIGINT
    ) AS cumulative_completed_count
FROM stg_encounters
WHERE visit_type IS NOT NULL
GROUP BY encounter_month, visit_type, encounter_status
