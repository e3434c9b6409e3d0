-- With fewer attempts, a pull stops at the first walked page that failed as often.
WITH limits AS (SELECT unnest([1, 2, 3]) AS max_attempts),
walked AS (${parts/walked_pages}),
pulls AS (
    SELECT max_attempts, pull_id, outcome <> 'health_failed' AS healthy,
        min(page) FILTER (body IS NULL OR failures >= max_attempts) AS stopped_at
    FROM limits, (${feed_pull_outcomes}) JOIN walked USING (pull_id)
    GROUP BY ALL
),
failed AS (
    SELECT pull_id, page, if(http_status = 503, coalesce(retry_after, 1), 0.5) AS wait,
        row_number() OVER (PARTITION BY pull_id, page ORDER BY response_id) AS attempt
    FROM (SELECT DISTINCT * FROM feed_responses) JOIN walked USING (pull_id, page)
    QUALIFY attempt <= failures
),
costs AS (
    SELECT max_attempts, pull_id, count(*) AS failures, sum(wait) AS waited
    FROM pulls JOIN failed USING (pull_id)
    WHERE healthy AND attempt <= max_attempts AND coalesce(page <= stopped_at, true)
    GROUP BY ALL
),
judged AS (
    SELECT *, healthy AND stopped_at IS NULL AS live
    FROM pulls
    LEFT JOIN costs USING (max_attempts, pull_id)
    LEFT JOIN (SELECT pull_id, count(*) AS paged FROM (${scan_paged_feed}) GROUP BY ALL)
        USING (pull_id)
    LEFT JOIN (SELECT pull_id, count(*) AS saved FROM (${scan_feed_snapshots}) GROUP BY ALL)
        USING (pull_id)
)
SELECT max_attempts,
    count(*) FILTER (live) AS live_pulls,
    count(*) FILTER (healthy AND NOT live) AS page_failed_pulls,
    count(*) FILTER (NOT healthy) AS health_failed_pulls,
    coalesce(sum(failures), 0)::BIGINT AS failed_attempts,
    coalesce(sum(waited), 0)::DOUBLE AS wait_seconds,
    coalesce(sum(paged) FILTER (live), 0)::BIGINT AS live_records,
    coalesce(sum(saved) FILTER (NOT live), 0)::BIGINT AS backup_records
FROM limits LEFT JOIN judged USING (max_attempts)
GROUP BY ALL
