-- uses: mart_encounter_volume_trend, cost_issue_counts
WITH trend_counts AS (
    SELECT
        count(*) AS total_records,
        count(*) - count(encounter_month) AS encounter_month_null,
        count(*) - count(completed_visits) AS completed_visits_null,
        count(*) FILTER (completed_visits <= 0) AS completed_visits_zero,
        count(*) FILTER (pct_of_month_visits NOT BETWEEN 0 AND 100)
            AS pct_of_month_visits_out_of_range,
        count(*) FILTER (rank_in_month NOT BETWEEN 1 AND 4) AS rank_in_month_out_of_range,
        count(*) FILTER (visit_type NOT IN ('FOLLOW-UP', 'NEW PATIENT', 'PROCEDURE', 'TELEHEALTH'))
            AS unexpected_visit_type,
        count(DISTINCT encounter_month) FILTER (shares < 99.95 OR shares >= 100.05)
            AS percentages_dont_sum_to_100
    FROM (
        SELECT *,
            sum(pct_of_month_visits::DECIMAL(9, 2)) OVER (PARTITION BY encounter_month) AS shares
        FROM mart_encounter_volume_trend
    )
),
counts AS (
    SELECT
        trend_counts.*,
        clinicians AS mart_cost_per_wrvu_total_records,
        low_ratios AS efficiency_ratio_non_positive,
        cost_per_wrvu_employee_key_null, cost_per_wrvu_null, cost_per_wrvu_negative,
        unexpected_efficiency_category, cost_per_wrvu_quartile_invalid,
        wrvu_per_fte_quartile_invalid
    FROM trend_counts POSITIONAL JOIN cost_issue_counts
)
SELECT *, NULL AS statistics
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE issue_count)
UNION ALL
SELECT
    'total_completed_visits_by_type', 0,
    format(
        'FOLLOW-UP={} NEW PATIENT={} PROCEDURE={} TELEHEALTH={}',
        count(*) FILTER (visit_type = 'FOLLOW-UP'), count(*) FILTER (visit_type = 'NEW PATIENT'),
        count(*) FILTER (visit_type = 'PROCEDURE'), count(*) FILTER (visit_type = 'TELEHEALTH')
    )
FROM completed_encounters
UNION ALL
SELECT
    'date_range_coverage', 0,
    format('Earliest: {} Latest: {}', min(encounter_month), max(encounter_month))
FROM mart_encounter_volume_trend
UNION ALL
SELECT
    unnest(['employees_by_service_line', 'cost_per_wrvu_service_line_stats']),
    0,
    unnest([
        format('Total employees in cost analysis: {}', clinicians),
        format('Min={:.2f} Max={:.2f} Median={:.2f}', low, high, middle)
    ])
FROM cost_issue_counts
