SELECT event_id, count(*) AS record_count, count(DISTINCT event_key) AS event_count,
    count(DISTINCT company_key) AS company_count, min(record_id) AS first_record_id
FROM (${parts/landed_reports})
WHERE event_id <> ''
GROUP BY ALL
HAVING event_count > 1
