WITH facts AS (
    SELECT * REPLACE (coalesce(country, '') AS country),
        date_trunc('month', published_at)::DATE AS published_month
    FROM (${parts/stored_scores})
)
SELECT (3 - grouping(country) - grouping(category) - grouping(published_month))::INTEGER AS depth,
    country, category, published_month, count(*) AS event_count,
    count(DISTINCT company_name) AS companies, avg(event_risk_score) AS mean_score,
    max(event_risk_score) AS max_score
FROM facts
GROUP BY ROLLUP (country, category, published_month)
HAVING count(*) > 0
