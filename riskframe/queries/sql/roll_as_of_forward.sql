WITH dated AS (SELECT *, unnest([DATE '2026-07-24', DATE '2026-07-25']) AS as_of
    FROM (${parts/stored})),
to_rate AS (SELECT *, as_of AS variant FROM (${parts/dated_scores})),
rated AS (SELECT * FROM to_rate JOIN (${parts/ratings}) USING (company_name, variant))
SELECT o.stored_id, o.company_name, n.recency_weight AS new_weight,
    o.event_risk_score AS old_score, n.event_risk_score AS new_score,
    o.risk_score AS company_old_score, n.risk_score AS company_new_score
FROM rated o JOIN rated n ON n.stored_id = o.stored_id AND n.as_of > o.as_of
    AND n.weight <> o.weight
