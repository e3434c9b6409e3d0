WITH scores AS (
    SELECT category AS population, event_risk_score AS score FROM (${parts/stored_scores})
    UNION ALL
    SELECT 'companies', risk_score FROM (${rescore_as_of})
),
sorted AS (
    SELECT population, count(*) AS score_count, list(score ORDER BY score) AS ascending
    FROM scores
    GROUP BY ALL
)
SELECT population, score_count,
    ascending[(50 * score_count + 99) // 100] AS median,
    ascending[(90 * score_count + 99) // 100] AS percentile_90,
    ascending[(99 * score_count + 99) // 100] AS percentile_99
FROM sorted
