SELECT search_id, published_at::DATE AS published_date, count(*) AS match_count,
    max(event_risk_score) AS max_score,
    first(stored_id ORDER BY event_risk_score DESC, stored_id) AS top_stored_id
FROM (${search_events})
GROUP BY ALL
