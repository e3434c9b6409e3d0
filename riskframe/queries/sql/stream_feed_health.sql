WITH requests AS (
    SELECT DISTINCT *, page = 0
        OR coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS sound
    FROM feed_responses
)
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (http_status = 200 AND sound) AS succeeded,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 503) AS unavailable,
    count(*) FILTER (http_status NOT IN (200, 503)) AS other_errors,
    count(*) FILTER (http_status = 200 AND NOT sound) AS malformed
FROM requests
GROUP BY ALL
