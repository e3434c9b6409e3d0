WITH to_rate AS (SELECT *, 0 AS variant FROM (${parts/stored_scores}) WHERE confidence >= 0.25)
SELECT company_name, usual.event_count - coalesce(strong.event_count, 0) AS weak_events,
    usual.risk_score, usual.risk_level,
    strong.risk_score AS strict_score, strong.risk_level AS strict_level
FROM (${rescore_as_of}) usual LEFT JOIN (${parts/ratings}) strong USING (company_name)
WHERE weak_events > 0
