WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY cents DESC) AS place
    FROM (${parts/stored_scores})
),
to_rate AS (SELECT * FROM (SELECT *, unnest([5, 10]) AS variant FROM placed)
    WHERE place <= variant),
rated AS (${parts/ratings})
SELECT company_name, five.risk_score AS score_top5, five.risk_level AS level_top5,
    ten.risk_score AS score_top10, ten.risk_level AS level_top10,
    five.risk_level <> ten.risk_level AS level_differs
FROM rated five JOIN rated ten USING (company_name)
WHERE five.variant = 5 AND ten.variant = 10
