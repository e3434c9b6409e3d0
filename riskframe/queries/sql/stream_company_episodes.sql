WITH marked AS (
    SELECT *, published_at > lag(published_at) OVER in_time + INTERVAL 48 HOURS AS opens
    FROM (${parts/stored})
    WINDOW in_time AS (PARTITION BY company_name ORDER BY published_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_name ORDER BY published_at)
        AS episode
    FROM marked
)
SELECT company_name, min(published_at) AS started_at, max(published_at) AS ended_at,
    count(*) AS event_count, max(severity) AS max_severity
FROM numbered
GROUP BY company_name, episode
