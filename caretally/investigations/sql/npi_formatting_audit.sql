-- uses: stg_employees
SELECT
    *,
    EXISTS (FROM stg_employees WHERE npi = normalized_npi) AS normalized_matches,
    EXISTS (FROM stg_employees WHERE npi = repaired_npi) AS repaired_matches
FROM (
    SELECT
        raw_npi,
        row_count,
        CASE WHEN regexp_full_match(whole, '[+-]?0*[0-9]{1,38}')
            THEN CAST(TRY_CAST(whole AS HUGEINT) AS VARCHAR)
        END AS normalized_npi,
        CASE WHEN regexp_full_match(shortened, '[+-]?0*[0-9]{1,38}')
            THEN CAST(TRY_CAST(shortened AS HUGEINT) AS VARCHAR)
        END AS repaired_npi
    FROM (
        SELECT
            provider_npi AS raw_npi,
            count(*) AS row_count,
            regexp_replace(provider_npi, '[ .]', '', 'g') AS whole,
            regexp_replace(provider_npi, '[.] *0 *$|[ .]', '', 'g') AS shortened
        FROM raw_encounters
        WHERE NOT regexp_full_match(provider_npi, '[0-9]{10}')
        GROUP BY provider_npi
    )
)
