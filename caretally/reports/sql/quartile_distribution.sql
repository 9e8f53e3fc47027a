-- uses: clinician_costs
SELECT
    service_line,
    (count(*) + 3) // 4 AS quartile_1,
    (count(*) + 2) // 4 AS quartile_2,
    (count(*) + 1) // 4 AS quartile_3,
    count(*) // 4 AS quartile_4
FROM clinician_costs
GROUP BY ALL
