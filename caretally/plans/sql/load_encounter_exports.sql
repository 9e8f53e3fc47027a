WITH
pieces AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS piece
    FROM encounter_exports
    WHERE line_no <> 1
),
fields AS (
    SELECT
        line_id,
        coalesce(len(piece) = 10 AND array_to_string(piece, '') = line_text || ',', false) AS whole,
        [nullif(if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2]), '') FOR p IN piece] AS field,
        nullif(trim(field[5], ' '), '') AS day_text,
        [nullif(trim(f, ' '), '') FOR f IN field[9:10]] AS amount_texts
    FROM pieces
),
typed AS (
    SELECT
        *,
        CASE WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}'
            THEN try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE
        END AS day,
        [
            if(a SIMILAR TO '[+-]?(\d+[.]?\d*|[.]\d+)', TRY_CAST(a AS DECIMAL(12, 2)), NULL)
            FOR a IN amount_texts
        ] AS amounts,
        CASE
            WHEN NOT whole THEN 'bad_layout'
            WHEN day_text IS NOT NULL AND coalesce(year(day), 0) < 1 THEN 'bad_date'
            WHEN list_count(amounts) < list_count(amount_texts) THEN 'bad_number'
        END AS reject_reason
    FROM fields
)
SELECT
    line_id, field[1] AS encounter_id, field[2] AS patient_mrn, field[3] AS provider_name,
    field[4] AS provider_npi, day AS encounter_date, field[6] AS department, field[7] AS visit_type,
    field[8] AS encounter_status, amounts[1] AS wrvu, amounts[2] AS charge_amount, reject_reason
FROM typed
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM typed WHERE reject_reason IS NOT NULL
