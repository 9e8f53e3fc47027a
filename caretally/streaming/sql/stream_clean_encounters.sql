-- uses: filled_encounter_rows
SELECT DISTINCT
    load_row_id,
    received_at::DATE AS load_date,
    * EXCLUDE (load_row_id, received_at),
    load_date - encounter_date AS days_late
FROM filled_encounter_rows
WHERE load_row_id IS NOT NULL
