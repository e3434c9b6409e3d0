WITH to_rate AS (SELECT lower(company_name) AS company_name, 0 AS variant, cents
    FROM (${parts/stored_scores})),
splits AS (
    SELECT lower(company_name) AS company_key, list(company_name ORDER BY company_name) AS names,
        min(risk_score) AS min_split_score, max(risk_score) AS max_split_score
    FROM (${rescore_as_of})
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT splits.*, risk_score, risk_level, event_count
FROM splits JOIN (${parts/ratings}) ON company_name = company_key
