WITH bodies AS (
    SELECT pull_id, 1 AS page, body, '$' AS path
    FROM feed_snapshots
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\[')
)
SELECT * EXCLUDE (page) FROM (${parts/json_records})
