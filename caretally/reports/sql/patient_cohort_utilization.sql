-- uses: completed_encounters
SELECT
    year(first_day) AS cohort_year,
    CASE
        WHEN birth_date IS NULL OR birth_date > first_day OR years > 115 THEN 'UNKNOWN'
        WHEN years < 18 THEN '0-17' WHEN years < 40 THEN '18-39' WHEN years < 65 THEN '40-64'
        ELSE '65+'
    END AS age_band,
    coalesce(nullif(upper(trim(sex, ' ')), ''), 'UNKNOWN') AS sex,
    coalesce(nullif(upper(trim(payer_class, ' ')), ''), 'UNKNOWN') AS payer_class,
    count(DISTINCT patient_id) AS patient_count,
    count(*) AS completed_visits,
    sum(wrvu)::DOUBLE AS total_wrvu,
    count(DISTINCT patient_id) FILTER (encounter_date - first_day BETWEEN 1 AND 365)
        AS returned_patients
FROM (
    SELECT
        *,
        (strftime(first_day, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000 AS years
    FROM (
        SELECT *, min(encounter_date) OVER (PARTITION BY patient_id) AS first_day
        FROM completed_encounters
    )
    LEFT JOIN patients ON patient_mrn = patient_id
)
GROUP BY 1, 2, 3, 4
