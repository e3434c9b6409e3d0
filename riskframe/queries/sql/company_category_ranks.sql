SELECT *, event_count / sum(event_count) OVER company AS share,
    row_number() OVER (company ORDER BY event_count DESC, category)::INTEGER AS category_rank,
    category_rank <= 3 AS is_top
FROM (SELECT company_name, category, count(*) AS event_count FROM stored_events GROUP BY ALL)
WINDOW company AS (PARTITION BY company_name)
