-- uses: int_encounter_volume, cost_issue_counts
WITH volume_counts AS (
    SELECT
        count(*) AS int_encounter_volume_total_records,
        count(*) - count(encounter_month) AS encounter_month_null,
        count(*) - count(encounter_count) AS encounter_count_null,
        count(*) FILTER (encounter_count <= 0) AS encounter_count_zero,
        count(*) FILTER (total_wrvu < 0) AS total_wrvu_negative,
        count(*) FILTER (abs(avg_wrvu_per_encounter - total_wrvu / encounter_count) > 0.0051)
            AS avg_wrvu_consistency,
        count(*) FILTER (encounter_status NOT IN ('COMPLETED', 'CANCELLED', 'NO-SHOW'))
            AS unexpected_encounter_status,
        count(*) FILTER (visit_type NOT IN ('FOLLOW-UP', 'NEW PATIENT', 'PROCEDURE', 'TELEHEALTH'))
            AS unexpected_visit_type
    FROM int_encounter_volume
),
counts AS (
    SELECT
        volume_counts.*,
        clinicians AS int_cost_per_wrvu_total_records,
        low_ratios AS efficiency_ratio_out_of_range,
        cost_per_wrvu_employee_key_null, cost_per_wrvu_null, cost_per_wrvu_negative,
        unexpected_efficiency_category, wrvu_per_fte_consistency,
        cost_per_wrvu_calculation_consistency
    FROM volume_counts POSITIONAL JOIN cost_issue_counts
)
SELECT *, NULL AS statistics
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE issue_count)
UNION ALL
SELECT
    unnest(['total_encounter_count_by_status', 'total_encounter_count_by_visit_type']),
    0,
    unnest([
        format(
            'COMPLETED={} CANCELLED={} NO-SHOW={}',
            count(*) FILTER (encounter_status = 'COMPLETED'),
            count(*) FILTER (encounter_status = 'CANCELLED'),
            count(*) FILTER (encounter_status = 'NO-SHOW')
        ),
        format(
            'FOLLOW-UP={} NEW PATIENT={} PROCEDURE={} TELEHEALTH={}',
            count(*) FILTER (visit_type = 'FOLLOW-UP'),
            count(*) FILTER (visit_type = 'NEW PATIENT'),
            count(*) FILTER (visit_type = 'PROCEDURE'), count(*) FILTER (visit_type = 'TELEHEALTH')
        )
    ])
FROM stg_encounters
WHERE visit_type IS NOT NULL
UNION ALL
SELECT
    'date_range_coverage', 0,
    format('Earliest month: {} Latest month: {}', min(encounter_month), max(encounter_month))
FROM int_encounter_volume
UNION ALL
SELECT
    unnest(['employees_by_service_line', 'cost_per_wrvu_statistics']),
    0,
    unnest([
        format('Total employees with encounter data: {}', clinicians),
        format('min={:.2f} max={:.2f} median={:.2f}', low, high, middle)
    ])
FROM cost_issue_counts
