SELECT
    *,
    trim(raw_value, ' ') AS trimmed_text,
    upper(trimmed_text) AS upper_text,
    lower(trimmed_text) AS lower_text,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower_text, ' ')], ' ')
        AS title_text
FROM (SELECT provider_name AS raw_value, count(*) AS row_count FROM raw_encounters GROUP BY ALL)
