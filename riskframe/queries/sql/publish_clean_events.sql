SELECT record_id, event_id, company_name, category, severity, confidence, published_at, country,
    source, description
FROM (${parts/landed_reports})
WHERE place = 1
