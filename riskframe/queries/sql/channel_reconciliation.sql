WITH winners AS (
    SELECT * FROM (${parts/landed_reports})
    QUALIFY row_number() OVER (PARTITION BY event_key, channel ORDER BY place) = 1
)
SELECT company_key, category, description_key,
    CASE WHEN a.record_id IS NULL THEN 'csv_only' WHEN c.record_id IS NULL THEN 'api_only'
        ELSE 'both' END AS presence,
    a.record_id AS api_record_id, c.record_id AS csv_record_id,
        a.severity - c.severity AS severity_gap,
    CASE WHEN presence = 'both' THEN '' NOT IN (a.country, c.country)
        AND a.country <> c.country END AS country_conflict
FROM (SELECT * FROM winners WHERE channel = 'API') a
FULL JOIN (SELECT * FROM winners WHERE channel = 'CSV') c USING (company_key, category,
    description_key)
