WITH dated AS (SELECT *, DATE '2026-07-24' + unnest(range(32))::INTEGER AS as_of
    FROM (${parts/stored})),
to_rate AS (SELECT *, as_of AS variant FROM (${parts/dated_scores})),
rated AS (SELECT *, list_position(['LOW', 'MEDIUM', 'HIGH'], risk_level) AS height
    FROM (${parts/ratings}))
SELECT company_name, today.risk_score, today.risk_level,
    min(later.variant) FILTER (later.height < today.height) AS drop_date,
    arg_min(later.risk_level, later.variant) FILTER (later.height < today.height) AS drop_level,
    arg_max(later.risk_score, later.variant) AS final_score
FROM rated today JOIN rated later USING (company_name)
WHERE today.variant = DATE '2026-07-24' AND today.risk_level <> 'LOW'
GROUP BY ALL
