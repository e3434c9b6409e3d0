-- Display names and keys for sent_names(raw_name). Word boundaries know only ASCII here, so
-- other letters are wrapped in word characters while the suffixes are removed.
WITH wrapped AS (
    SELECT DISTINCT raw_name, regexp_replace(
        rtrim(trim(regexp_replace(raw_name, '${space}+', ' ', 'g'), ' '), ',. '),
        '([^\x00-\x7f\PL])', '_0_\1_0_', 'g') AS name
    FROM sent_names
    WHERE raw_name IS NOT NULL
),
unsuffixed AS (
    SELECT raw_name, rtrim(replace(regexp_replace(name,
        '\b(pvt\.?\s*ltd\.?|ltd\.?|inc\.?|corp\.?|corporation|co\.?|plc\.?|private\s+limited|limited)\b',
        '', 'gi'), '_0_', ''), ',. ') AS name
    FROM wrapped
)
SELECT
    raw_name,
    coalesce(array_to_string(list_transform(regexp_extract_all(name, '[^ ]+'), lambda w: CASE
        WHEN length(w) <= 4 AND regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '\p{Ll}')
            THEN w
        ELSE upper(w[1]) || lower(w[2:]) END), ' '), '') AS company_name,
    lower(company_name) AS company_key
FROM unsuffixed
