-- uses: encounter_issue_counts
SELECT check_name, issue_count, NULL AS statistics
FROM encounter_issue_counts WHERE stage = 'staged'
UNION ALL
SELECT
    unnest(['wrvu_statistics', 'charge_amount_statistics']),
    0,
    format(
        'min={:.2f} max={:.2f} avg={:.2f}',
        unnest([min(wrvu), min(charge_amount)]),
        unnest([max(wrvu), max(charge_amount)]),
        round(unnest([avg(wrvu), avg(charge_amount)])::DECIMAL(38, 8), 2)
    )
FROM stg_encounters
