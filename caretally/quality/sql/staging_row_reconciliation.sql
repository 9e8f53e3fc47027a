-- uses: stg_employees
-- Each outcome's count is the number of rows left before its step less the number left after it.
SELECT
    relation,
    outcome,
    remaining[step] - remaining[step + 1] AS row_count,
    round((100 * row_count / nullif(remaining[1], 0))::DECIMAL(38, 8), 2)::DOUBLE AS pct_of_rows
FROM (
    SELECT *, unnest(outcomes) AS outcome, generate_subscripts(outcomes, 1) AS step
    FROM (
        SELECT
            'raw_employees' AS relation,
            ['null_id', 'superseded', 'null_fte', 'kept'] AS outcomes,
            [
                count(*), count(employee_id), count(DISTINCT employee_id),
                (SELECT count(*) FROM stg_employees), 0
            ] AS remaining
        FROM raw_employees
        UNION ALL
        SELECT
            'raw_encounters',
            ['null_id', 'null_patient', 'null_date', 'duplicate', 'kept'],
            [
                count(*), count(encounter_id), count(encounter_id || patient_mrn), count(whole_key),
                count(DISTINCT (encounter_id, patient_mrn, encounter_date))
                    FILTER (whole_key IS NOT NULL),
                0
            ]
        FROM (
            SELECT *, encounter_id || patient_mrn || encounter_date AS whole_key FROM raw_encounters
        )
    )
)
