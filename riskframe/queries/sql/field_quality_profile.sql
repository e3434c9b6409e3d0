WITH judged AS (
    SELECT * EXCLUDE (source),
        (SELECT source FROM raw_events WHERE record_id = c.record_id) AS source, [
        if(failed_check = 'company', 'company_name', ''),
            if(clean.category IS NULL, 'category', ''),
        if(clean.severity IS NULL, 'severity', ''), if(clean.confidence IS NULL, 'confidence', ''),
        if(clean.published_at IS NULL, 'published_at', '')] AS failing
    FROM (${parts/landed_checked}) c
)
SELECT channel, field_name, count(*) AS records, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '${space}*')) AS blank_count,
        count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    count(*) FILTER (list_contains(failing, field_name)) AS invalid_count
FROM judged UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    event_id, company_name, category, severity, confidence, published_at, country, source,
        description))
GROUP BY ALL
