-- uses: stg_employees, stg_encounters
WITH
keyed AS (SELECT coalesce(provider_npi, 'UNKNOWN') AS provider_key, * FROM stg_encounters),
members AS (SELECT provider_key FROM keyed UNION SELECT 'UNKNOWN'),
usual_names AS (
    SELECT DISTINCT ON (provider_key) provider_key, provider_name AS usual_name
    FROM keyed
    WHERE provider_name <> ''
    GROUP BY provider_key, provider_name
    ORDER BY count(*) DESC, provider_name
),
holders AS (
    SELECT npi AS provider_key, count(*) AS holder_count, min(employee_key) AS first_holder
    FROM stg_employees
    WHERE npi <> 'UNKNOWN'
    GROUP BY npi
)
SELECT
    provider_key,
    if(provider_key = 'UNKNOWN', 'Unknown Provider', usual_name) AS provider_name,
    coalesce(holder_count, 0) AS employee_count,
    first_holder AS employee_key,
    holder.department AS service_line,
    count(encounter_id) AS encounter_count,
    min(encounter_date) AS first_visit,
    max(encounter_date) AS last_visit,
    coalesce(sum(wrvu) FILTER (encounter_status = 'COMPLETED'), 0)::DOUBLE AS completed_wrvu
FROM members
LEFT JOIN keyed USING (provider_key)
LEFT JOIN usual_names USING (provider_key)
LEFT JOIN holders USING (provider_key)
LEFT JOIN stg_employees AS holder ON holder.employee_key = first_holder
GROUP BY provider_key, usual_name, holder_count, first_holder, holder.department
