-- uses: stg_employees, completed_encounters, employee_history
SELECT
    encounter_month,
    period.department AS service_line,
    count(*) AS completed_visits,
    count(DISTINCT pair.employee_id) AS clinician_count,
    sum(wrvu)::DOUBLE AS total_wrvu,
    sum(if(period.department IS DISTINCT FROM pair.department, wrvu, 0))::DOUBLE AS reassigned_wrvu
FROM (
    SELECT
        person.employee_id, person.department, encounter_month, wrvu,
        greatest(encounter_date, opening.valid_from) AS day
    FROM completed_encounters
    JOIN stg_employees AS person ON npi = provider_npi
    JOIN employee_history AS opening ON opening.employee_id = person.employee_id AND period_no = 1
) AS pair
ASOF JOIN employee_history AS period ON pair.employee_id = period.employee_id AND day >= valid_from
GROUP BY ALL
