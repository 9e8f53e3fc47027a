-- uses: relation_sizes, schema_test_report
WITH RECURSIVE
inputs (model, input) AS (
    VALUES
        ('stg_employees', 'raw_employees'),
        ('stg_encounters', 'raw_encounters'),
        ('int_encounter_volume', 'stg_encounters'),
        ('int_cost_per_wrvu', 'stg_employees'),
        ('int_cost_per_wrvu', 'stg_encounters'),
        ('mart_encounter_volume_trend', 'int_encounter_volume'),
        ('mart_cost_per_wrvu', 'int_cost_per_wrvu')
),
tested AS (
    SELECT
        *,
        CASE
            WHEN failed = 0 THEN 'pass'
            WHEN build_mode = 'warn_sources' AND starts_with(relation, 'raw_') THEN 'warn'
            ELSE 'error'
        END AS verdict
    FROM (
        SELECT
            unnest(['strict', 'warn_sources']) AS build_mode,
            relation,
            count(*) FILTER (NOT passed) AS failed
        FROM schema_test_report
        GROUP BY relation
    )
),
skipped (build_mode, relation) AS (
    SELECT build_mode, model FROM tested JOIN inputs ON input = relation WHERE verdict = 'error'
    UNION
    SELECT build_mode, model FROM skipped JOIN inputs ON input = relation
)
SELECT build_mode, relation, verdict AS status, row_count, failed AS failed_tests
FROM tested
JOIN relation_sizes USING (relation)
ANTI JOIN skipped USING (build_mode, relation)
UNION ALL
SELECT *, 'skipped', NULL, NULL FROM skipped
