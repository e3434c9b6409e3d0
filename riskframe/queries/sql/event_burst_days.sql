WITH by_category AS (
    SELECT company_name, published_at::DATE AS published_date, category, count(*) AS n,
        max(severity) AS severity
    FROM (${parts/stored})
    GROUP BY ALL
),
daily AS (
    SELECT company_name, published_date, sum(n)::BIGINT AS event_count,
        max(severity) AS max_severity,
        first(category ORDER BY n DESC, category) AS top_category
    FROM by_category
    GROUP BY ALL
)
SELECT d.company_name, d.published_date, d.event_count,
    coalesce(sum(earlier.event_count), 0)::BIGINT AS prior_count, d.max_severity, d.top_category
FROM daily d
LEFT JOIN daily earlier
    ON earlier.company_name = d.company_name AND d.published_date - earlier.published_date BETWEEN 1
        AND 30
GROUP BY d.company_name, d.published_date, d.event_count, d.max_severity, d.top_category
HAVING d.event_count >= 3 AND 10 * d.event_count >= prior_count
