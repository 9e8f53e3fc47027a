-- uses: stg_employees
SELECT
    fte,
    count(*) AS physician_count,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 8), 2)::DOUBLE AS pct_of_physicians
FROM stg_employees
WHERE contains(upper(job_title), 'PHYSICIAN')
GROUP BY fte
