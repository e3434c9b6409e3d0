WITH dated AS (
    SELECT *, DATE '2026-01-23' + 7 * unnest(range(27))::INTEGER AS as_of FROM (${parts/stored})
),
to_rate AS (SELECT *, as_of AS variant FROM (${parts/dated_scores})
    WHERE published_at::DATE <= as_of)
SELECT company_name, variant AS as_of, risk_score, risk_level, event_count,
    round(risk_score - lag(risk_score) OVER (PARTITION BY company_name ORDER BY variant), 2)
        AS score_change
FROM (${parts/ratings})
