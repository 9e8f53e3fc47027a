-- uses: stg_employees, completed_encounters
SELECT
    encounter_month,
    CASE
        WHEN provider_npi IS NULL THEN 'no_npi'
        WHEN matches = 1 THEN 'one_employee'
        WHEN matches > 1 THEN 'shared_npi'
        WHEN regexp_full_match(provider_npi, '[0-9]{10}') THEN 'no_employee'
        ELSE 'malformed_npi'
    END AS outcome,
    count(*) AS encounter_count,
    sum(wrvu)::DOUBLE AS total_wrvu,
    sum(wrvu * matches)::DOUBLE AS credited_wrvu
FROM (
    SELECT *, (SELECT count(*) FROM stg_employees WHERE npi = provider_npi) AS matches
    FROM completed_encounters
)
GROUP BY ALL
