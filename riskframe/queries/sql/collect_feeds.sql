WITH gathered AS (
    SELECT 'API' AS channel, pull_id AS batch_id, * EXCLUDE (pull_id, origin)
    FROM (${scan_feed_failover})
    UNION ALL
    SELECT 'CSV', * FROM (${scan_csv_files})
)
SELECT * REPLACE (coalesce(nullif(source, ''), channel) AS source) FROM gathered
