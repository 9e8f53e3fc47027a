-- For each document, the one that stays among those whose texts are equal but for white space.
SELECT
    doc_id,
    first(doc_id) OVER longest_first AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER longest_first = 1 AS kept,
    text_sha256
FROM (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW longest_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
