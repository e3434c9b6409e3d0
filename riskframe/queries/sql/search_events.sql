WITH stored_keys AS (
    WITH sent_names AS (SELECT company_name AS raw_name FROM stored_events)
    SELECT raw_name, company_key FROM (${parts/company_names})
),
runnable AS (
    SELECT resolved.*, min_score
    FROM (${check_event_searches}) resolved JOIN event_searches USING (search_id)
    WHERE status = 'ok'
)
SELECT search_id, e.*
FROM (${publish_scored_events}) e
JOIN stored_keys k ON raw_name = company_name
JOIN runnable s
    ON coalesce(s.company_key = k.company_key, true)
    AND coalesce(s.category = e.category, true)
    AND coalesce(event_risk_score >= min_score, true)
    AND coalesce(lower(s.country) = lower(coalesce(e.country, '')), true)
    AND coalesce(published_at >= start_ts, true)
    AND coalesce(published_at <= end_ts, true)
