SELECT (published_at::DATE - days_back::INTEGER)::TIMESTAMP AS window_start, category,
    count(*) AS event_count, count(*) FILTER (severity >= 4) AS severe_count,
    avg(severity * 20 * confidence) AS mean_base_score
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${parts/stored}))
GROUP BY ALL
