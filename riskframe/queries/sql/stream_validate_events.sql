WITH dated AS (SELECT *, received_at::DATE AS as_of FROM (${parts/landed_reports}))
SELECT record_id, 'rejected' AS route, rejection_reason FROM (${quarantine_rejects})
UNION ALL BY NAME
SELECT record_id, 'valid' AS route, company_name, category, published_at,
    event_risk_score AS arrival_score
FROM (${parts/dated_scores})
