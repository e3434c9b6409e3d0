WITH merged AS (WITH clean_events AS (${merge_new_events}) SELECT * FROM (${parts/profiles}))
SELECT company_name,
    CASE WHEN o.risk_score IS NULL THEN 'added' WHEN n.risk_score IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.risk_score AS old_score, n.risk_score AS new_score,
    o.risk_level AS old_level, n.risk_level AS new_level,
    o.event_count AS old_count, n.event_count AS new_count
FROM (${rescore_as_of}) o FULL JOIN merged n USING (company_name)
WHERE (o.risk_score, o.event_count, o.top_categories)
    IS DISTINCT FROM (n.risk_score, n.event_count, n.top_categories)
