WITH reloaded AS (
    SELECT company_name, count(*) AS reloaded_events, max(event_risk_score) AS max_event_score
    FROM (${parts/stored_scores})
    GROUP BY ALL
)
SELECT unnest(['array', 'lines']) AS layout, *
FROM (${rescore_as_of}) JOIN reloaded USING (company_name)
