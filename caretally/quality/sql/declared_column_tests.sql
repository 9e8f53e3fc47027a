-- One row per declared test. Tests for accepted values come with their list.
WITH lists AS (
    SELECT
        ['FOLLOW-UP', 'NEW PATIENT', 'PROCEDURE', 'TELEHEALTH'] AS types,
        ['COMPLETED', 'CANCELLED', 'NO-SHOW'] AS statuses,
        ['Above Average', 'Below Average', 'At Average'] AS categories,
        ['1', '2', '3', '4'] AS one_to_four,
        ['encounter_month', 'visit_type', 'total_wrvu', 'avg_wrvu_per_encounter'] AS volume_columns,
        [
            'employee_key', 'full_name', 'service_line', 'annual_salary', 'fte',
            'completed_encounters', 'total_wrvu', 'wrvu_per_fte', 'cost_per_wrvu',
            'service_line_avg_cost_per_wrvu', 'service_line_median_cost_per_wrvu',
            'service_line_avg_wrvu_per_fte', 'service_line_employee_count', 'efficiency_ratio',
            'efficiency_category'
        ] AS cost_columns,
        ['cost_per_wrvu_quartile', 'wrvu_per_fte_quartile'] AS quartiles
)
SELECT relation, unnest(tested) AS column_name, test_name, accepted
FROM lists, LATERAL (
    VALUES
        ('raw_employees', 'not_null', ['employee_id'], NULL),
        ('raw_encounters', 'not_null', ['encounter_id', 'patient_mrn', 'encounter_date'], NULL),
        ('stg_employees', 'not_null', ['employee_key', 'employee_id', 'full_name', 'hire_date'],
            NULL),
        ('stg_employees', 'unique', ['employee_key'], NULL),
        (
            'stg_encounters', 'not_null',
            ['encounter_key', 'encounter_id', 'patient_id', 'encounter_date'], NULL
        ),
        (
            'int_encounter_volume', 'not_null',
            volume_columns || ['encounter_status', 'encounter_count', 'cumulative_completed_count'],
            NULL
        ),
        ('int_encounter_volume', 'accepted_values', ['visit_type'], types),
        ('int_encounter_volume', 'accepted_values', ['encounter_status'], statuses),
        ('int_encounter_volume', 'not_constant', ['encounter_count'], NULL),
        ('int_cost_per_wrvu', 'not_null', cost_columns, NULL),
        ('int_cost_per_wrvu', 'unique', ['employee_key'], NULL),
        ('int_cost_per_wrvu', 'accepted_values', ['efficiency_category'], categories),
        (
            'mart_encounter_volume_trend', 'not_null',
            volume_columns || [
                'completed_visits', 'pct_of_month_visits', 'cumulative_visits_by_type',
                'rank_in_month'
            ],
            NULL
        ),
        ('mart_encounter_volume_trend', 'accepted_values', ['visit_type'], types),
        ('mart_encounter_volume_trend', 'accepted_values', ['rank_in_month'], one_to_four),
        (
            'mart_cost_per_wrvu', 'not_null',
            cost_columns || quartiles
                || ['cost_efficiency_rank', 'productivity_rank', 'pct_variance_from_median'],
            NULL
        ),
        ('mart_cost_per_wrvu', 'unique', ['employee_key'], NULL),
        ('mart_cost_per_wrvu', 'accepted_values', ['efficiency_category'], categories),
        ('mart_cost_per_wrvu', 'accepted_values', quartiles, one_to_four)
) AS tests (relation, test_name, tested, accepted)
