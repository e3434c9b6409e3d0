-- Standard names for sent_countries(raw_country).
WITH listed(standard, short) AS (VALUES
    ('United States', ['usa', 'u.s.a.']), ('United Kingdom', ['uk']),
    ('United Arab Emirates', ['uae']), ('India', []), ('Australia', ['aus']),
    ('Singapore', []), ('Germany', []), ('Japan', [])
),
trimmed AS (
    SELECT DISTINCT raw_country,
        regexp_replace(raw_country, '^${space}+|${space}+$', '', 'g') AS text,
        lower(regexp_replace(text, '${space}+', ' ', 'g')) AS folded
    FROM sent_countries
    WHERE raw_country IS NOT NULL
)
SELECT
    raw_country,
    coalesce(standard, array_to_string(list_transform(range(1, length(text) + 1), lambda i: CASE
        WHEN i > 1 AND regexp_matches(text[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(text[i])
        ELSE upper(text[i]) END), ''), '') AS country,
    standard IS NOT NULL AS known
FROM trimmed
LEFT JOIN listed ON folded = lower(standard) OR list_contains(short, folded)
