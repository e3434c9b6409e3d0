WITH reports AS (${parts/landed_reports}),
links AS (
    SELECT x.record_id AS a, y.record_id AS b FROM reports x JOIN reports y USING (event_key)
    UNION
    SELECT x.record_id, y.record_id FROM reports x JOIN reports y USING (company_key, event_id)
    WHERE event_id <> ''
)
SELECT record_id, component AS cluster_id, count(*) OVER together AS cluster_size,
    count(DISTINCT event_key) OVER together AS event_count
FROM reports JOIN (${parts/components}) ON node = record_id
WINDOW together AS (PARTITION BY component)
