SELECT company_key, category, description_key, count(*) - 1 AS duplicate_count,
    count(DISTINCT nullif(event_id, '')) AS distinct_event_ids,
    min(published_at) AS first_published, max(published_at) AS last_published
FROM (${parts/landed_reports})
GROUP BY ALL
HAVING count(*) > 1
