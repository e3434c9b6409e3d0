SELECT company_name, risk_score, top_categories[1] AS main_category,
    rank() OVER (ORDER BY risk_score DESC) AS overall_rank,
    rank() OVER (PARTITION BY top_categories[1] ORDER BY risk_score DESC) AS peer_rank,
    percent_rank() OVER (ORDER BY risk_score) AS percentile
FROM (${rescore_as_of})
