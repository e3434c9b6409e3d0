WITH reports AS (${parts/landed_reports})
SELECT a.record_id, a.company_key, a.category, count(*) AS confirmations,
    min(c.record_id) AS csv_record_id
FROM reports a JOIN reports c USING (event_key)
WHERE a.channel = 'API' AND c.channel = 'CSV'
    AND c.received_at BETWEEN a.received_at - INTERVAL 24 HOURS
        AND a.received_at + INTERVAL 24 HOURS
GROUP BY ALL
