WITH reports AS (
    SELECT record_id, place, confidence AS valid_confidence,
        count(DISTINCT source) OVER (PARTITION BY event_key) AS sources
    FROM (${parts/landed_reports})
)
SELECT clean.source AS source, count(*) AS received, count(failed_check) AS rejected,
    count(*) FILTER (place = 1) AS kept, count(*) FILTER (place > 1) AS duplicates,
    count(*) FILTER (valid_confidence < 0.25) AS low_confidence,
        avg(valid_confidence) AS mean_confidence,
    count(*) FILTER (place = 1 AND sources = 1) AS exclusive_events
FROM (${parts/landed_checked}) LEFT JOIN reports USING (record_id)
GROUP BY ALL
