SELECT * FROM (${publish_scored_events})
WHERE event_risk_score >= 70 AND published_at >= TIMESTAMP '2026-06-24'
