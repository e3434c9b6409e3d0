-- The company profiles of clean_events on the default date.
WITH to_rate AS (SELECT company_name, 0 AS variant, cents FROM (${parts/scores})),
leading_categories AS (
    SELECT company_name, list(category ORDER BY n DESC, category)[:3] AS top_categories
    FROM (SELECT company_name, category, count(*) AS n FROM clean_events GROUP BY ALL)
    GROUP BY ALL
)
SELECT company_name, risk_score, risk_level, event_count, top_categories
FROM (${parts/ratings}) JOIN leading_categories USING (company_name)
