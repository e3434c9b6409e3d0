-- The pages that each pull reaches from page 1. The body is null where no attempt was good.
WITH RECURSIVE attempts AS (
    SELECT *, coalesce(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'),
        false) AS good
    FROM (SELECT DISTINCT * FROM feed_responses)
    QUALIFY row_number() OVER (PARTITION BY pull_id, page ORDER BY response_id) <= 3
),
until_good AS (
    SELECT * FROM attempts
    QUALIFY coalesce(response_id <= min(response_id) FILTER (good) OVER (PARTITION BY pull_id,
        page), true)
),
tried AS (
    SELECT pull_id, page, any_value(body) FILTER (good) AS body,
        count(*) FILTER (NOT good) AS failures,
        sum(if(http_status = 503, coalesce(retry_after, 1), 0.5)) FILTER (NOT good) AS waited
    FROM until_good
    GROUP BY ALL
),
walk(pull_id, page) AS (
    SELECT DISTINCT pull_id, 1 FROM feed_responses
    UNION ALL
    SELECT pull_id, page + 1 FROM walk JOIN tried USING (pull_id, page)
    WHERE json_extract(body, '$.has_more')::VARCHAR = 'true'
)
SELECT * FROM walk LEFT JOIN tried USING (pull_id, page)
