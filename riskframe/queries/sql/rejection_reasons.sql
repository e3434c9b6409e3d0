SELECT rejection_reason, count(*) AS record_count, count(DISTINCT clean.source) AS sources,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM (${quarantine_rejects}) JOIN (${parts/landed_checked}) USING (record_id)
GROUP BY ALL
