SELECT company_name,
    row_number() OVER (PARTITION BY company_name ORDER BY cents DESC, stored_id)::INTEGER
        AS event_rank,
    event_risk_score, stored_id
FROM (${parts/stored_scores})
QUALIFY event_rank <= 10
