-- Each of name_keys(company_key) spelled with one byte for each character, because edit distances
-- count bytes here.
WITH alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS letters,
        string_agg(chr(n::INTEGER), '' ORDER BY n) AS bytes
    FROM (
        SELECT letter, row_number() OVER () AS n
        FROM (SELECT DISTINCT unnest(string_split(company_key, '')) AS letter FROM name_keys)
    )
)
SELECT DISTINCT company_key,
    translate(company_key, (SELECT letters FROM alphabet), (SELECT bytes FROM alphabet)) AS spelled
FROM name_keys
