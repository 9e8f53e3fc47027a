-- uses: stg_encounters
SELECT *, CAST(date_trunc('month', encounter_date) AS DATE) AS encounter_month
FROM stg_encounters
WHERE encounter_status = 'COMPLETED'
