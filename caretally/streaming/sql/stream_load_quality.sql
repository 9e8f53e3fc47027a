SELECT
    received_at::DATE AS load_date,
    sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS distinct_rows,
    count(*) - count(encounter_id || patient_mrn || encounter_date) AS null_key_rows,
    count(*) - count(provider_npi) AS null_npi_rows,
    count(*) FILTER (wrvu < 0 OR charge_amount < 0) AS negative_amount_rows,
    count(*) FILTER (
        upper(trim(encounter_status, ' ')) NOT IN ('COMPLETED', 'CANCELLED', 'NO-SHOW')
    ) AS unexpected_status_rows,
    count(*) FILTER (received_at::DATE - encounter_date > 30) AS late_rows,
    10 * null_npi_rows > distinct_rows AS npi_alert
FROM (SELECT *, count(*) AS deliveries FROM encounter_loads GROUP BY ALL)
GROUP BY load_date
