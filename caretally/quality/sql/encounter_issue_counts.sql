-- uses: stg_encounters
-- The counting checks on the raw and on the staged encounters.
WITH audited AS (
    SELECT 'staged' AS stage, true AS present, * FROM stg_encounters
    UNION ALL BY NAME
    SELECT 'raw' AS stage, true AS present, patient_mrn AS patient_id, * FROM raw_encounters
    UNION ALL BY NAME
    SELECT unnest(['raw', 'staged']) AS stage
)
UNPIVOT (
    SELECT
        stage,
        count(present) AS total_records,
        total_records - count(encounter_id) AS encounter_id_null,
        total_records - count(patient_id) AS patient_id_null,
        total_records - count(provider_npi) AS provider_npi_null,
        total_records - count(encounter_date) AS encounter_date_null_count,
        total_records - count(wrvu) AS wrvu_null_after_transformation,
        total_records - count(charge_amount) AS charge_amount_null_after_transformation,
        total_records - count(DISTINCT encounter_id) AS duplicate_encounter_ids,
        count(*) FILTER (wrvu < 0) AS wrvu_negative_values,
        count(*) FILTER (charge_amount < 0) AS charge_amount_negative_values,
        count(*) FILTER (regexp_matches(provider_name, '^ | $')) AS provider_name_trim_check,
        count(*) FILTER (regexp_matches(department, '^ | $')) AS department_trim_check,
        count(*) FILTER (regexp_matches(encounter_status, '^ | $')) AS encounter_status_trim_check,
        count(*) FILTER (encounter_date NOT BETWEEN DATE '2021-12-31' AND DATE '2024-12-31')
            AS encounter_date_out_of_range,
        count(*) FILTER (encounter_status NOT IN ('COMPLETED', 'CANCELLED', 'NO-SHOW'))
            AS unexpected_encounter_status,
        count(*) FILTER (visit_type NOT IN ('FOLLOW-UP', 'NEW PATIENT', 'PROCEDURE', 'TELEHEALTH'))
            AS unexpected_visit_type
    FROM audited
    GROUP BY stage
)
ON COLUMNS(* EXCLUDE (stage)) INTO NAME check_name VALUE issue_count
