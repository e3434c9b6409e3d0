-- The records in bodies(pull_id, page, body, path), with numbers as they were written.
WITH quoted AS (
    SELECT pull_id, page, path, array_to_string(list_transform(
        regexp_extract_all(body, '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[^"\d-]+'),
        lambda token: if(regexp_full_match(token, '-?\d.*'), '"' || token || '"', token)), '')
            AS body
    FROM bodies
),
listed AS (SELECT pull_id, page, json_extract(body, path)::JSON[] AS items FROM quoted),
elements AS (SELECT pull_id, page, unnest(items) AS item, generate_subscripts(items, 1) AS n
    FROM listed)
SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page, n)::INTEGER AS record_no,
    page,
    item ->> 'event_id' AS event_id, item ->> 'company_name' AS company_name,
    item ->> 'category' AS category, item ->> 'severity' AS severity,
    item ->> 'confidence' AS confidence, item ->> 'published_at' AS published_at,
    item ->> 'country' AS country, item ->> 'source' AS source,
        item ->> 'description' AS description
FROM elements
