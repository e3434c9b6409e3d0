WITH dated AS (SELECT *, unnest([DATE '2026-06-24', DATE '2026-07-24']) AS as_of
    FROM (${parts/stored})),
to_rate AS (SELECT *, as_of AS variant FROM (${parts/dated_scores})
    WHERE published_at::DATE <= as_of),
moves AS (
    SELECT *, lag(risk_level, 1, 'NONE') OVER (PARTITION BY company_name ORDER BY variant)
        AS from_level
    FROM (${parts/ratings})
    QUALIFY variant = DATE '2026-07-24'
)
SELECT from_level, risk_level AS to_level, count(*) AS companies,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share, avg(risk_score) AS mean_score
FROM moves
GROUP BY from_level, risk_level
