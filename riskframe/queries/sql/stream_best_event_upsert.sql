SELECT record_id, event_id, company_name, category, severity, confidence, published_at, country,
    source, description, count(*) OVER (PARTITION BY event_key) AS reports
FROM (${parts/landed_reports})
QUALIFY place = 1
