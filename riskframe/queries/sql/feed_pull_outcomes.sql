WITH health AS (
    SELECT pull_id,
        coalesce(first(http_status ORDER BY response_id) FILTER (page = 0) = 200, false) AS healthy
    FROM feed_responses
    GROUP BY ALL
),
totals AS (
    SELECT health.pull_id, healthy,
        max(page) FILTER (body IS NULL)::INTEGER AS failed_page,
        count(body)::INTEGER AS pages_read,
        coalesce(sum(failures), 0)::INTEGER AS failed_attempts,
        coalesce(sum(waited), 0)::DOUBLE AS wait_seconds
    FROM health LEFT JOIN (${parts/walked_pages}) walked ON healthy
        AND walked.pull_id = health.pull_id
    GROUP BY ALL
)
SELECT pull_id,
    CASE WHEN NOT healthy THEN 'health_failed' WHEN failed_page IS NULL THEN 'live'
        ELSE 'page_failed' END AS outcome,
    failed_page, pages_read, failed_attempts, wait_seconds
FROM totals
