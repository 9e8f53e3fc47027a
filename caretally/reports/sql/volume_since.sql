-- uses: int_encounter_volume
SELECT encounter_month, visit_type, encounter_count, total_wrvu
FROM int_encounter_volume
WHERE encounter_month >= DATE '2024-06-01'
