-- One rating for each company and variant in to_rate(company_name, variant, cents).
WITH tops AS (
    SELECT company_name, variant, count(*) AS event_count,
        list(cents ORDER BY cents DESC)[:10] AS top
    FROM to_rate
    GROUP BY ALL
)
SELECT company_name, variant, event_count,
    ((2 * list_sum(top) + len(top)) // (2 * len(top)))::BIGINT / 100 AS risk_score,
    CASE WHEN risk_score < 40 THEN 'LOW' WHEN risk_score < 70 THEN 'MEDIUM'
        ELSE 'HIGH' END AS risk_level
FROM tops
