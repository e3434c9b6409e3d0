-- A token is a field with the comma or line break that ends it.
WITH tokenised AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(regexp_replace(body, '^\x{feff}', ''), '\r\n?', chr(10), 'g') || chr(10),
        '(?:"(?:[^"]|"")*"|[^,\n]*)[,\n]') AS tokens
    FROM csv_files
),
placed AS (
    SELECT *, count(*) FILTER (token[-1] <> ',') OVER (
        PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
        FROM tokenised)
),
lines AS (
    SELECT file_id, line,
        list(if(token[1] = '"', replace(token[2:-3], '""', '"'), token[:-2]) ORDER BY n) AS f
    FROM placed
    GROUP BY ALL
    HAVING sum(length(token)) > 1
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INTEGER AS record_no,
    f[1] AS event_id, f[2] AS company_name, f[3] AS category, f[4] AS severity, f[5] AS confidence,
    f[6] AS published_at, f[7] AS country, f[8] AS source, f[9] AS description
FROM lines
QUALIFY record_no > 0
