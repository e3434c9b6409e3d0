WITH sent_names AS (SELECT nullif(company, '') AS raw_name FROM event_searches),
sent_categories AS (SELECT category AS raw_category FROM event_searches),
sent_countries AS (SELECT nullif(country, '') AS raw_country FROM event_searches),
bounds AS (
    SELECT text, try_strptime(text[:19], ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S']) - to_minutes(
        if(length(text) = 25,
            (text[20] || '1')::INTEGER * (text[21:22]::INTEGER * 60 + text[24:25]::INTEGER), 0)
    ) AS ts
    FROM (SELECT start_date AS text FROM event_searches UNION SELECT end_date FROM event_searches)
    WHERE regexp_full_match(text,
        '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
),
judged AS (
    SELECT search_id, n.company_key, c.category, o.country, lo.ts AS start_ts, hi.ts AS end_ts, CASE
        WHEN list_count([s.company, s.category, s.min_score::VARCHAR, s.country,
            coalesce(start_date, end_date)]) < 2
            THEN 'too_few_filters'
        WHEN s.category <> '' AND c.category IS NULL THEN 'unknown_category'
        WHEN (start_date <> '' AND lo.ts IS NULL) OR (end_date <> '' AND hi.ts IS NULL)
            THEN 'bad_date'
        ELSE 'ok'
    END AS status
    FROM event_searches s
    LEFT JOIN (${parts/company_names}) n ON raw_name = s.company
    LEFT JOIN (${parts/categories}) c ON raw_category = s.category
    LEFT JOIN (${parts/countries}) o ON raw_country = s.country
    LEFT JOIN bounds lo ON lo.text = start_date
    LEFT JOIN bounds hi ON hi.text = end_date
)
SELECT search_id, status, company_key, category, country, start_ts, end_ts FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT search_id, status FROM judged WHERE status <> 'ok'
