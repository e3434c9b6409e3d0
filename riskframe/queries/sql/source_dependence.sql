WITH facts AS (SELECT company_name, coalesce(source, '') AS source, cents
    FROM (${parts/stored_scores})),
dropped AS (SELECT company_name, source AS variant, count(*) AS source_events FROM facts
    GROUP BY ALL),
to_rate AS (SELECT * FROM dropped JOIN facts USING (company_name) WHERE source <> variant)
SELECT company_name, variant AS source, source_events, usual.risk_score, usual.risk_level,
    rest.risk_score AS score_without, rest.risk_level AS level_without
FROM dropped
JOIN (${rescore_as_of}) usual USING (company_name)
LEFT JOIN (${parts/ratings}) rest USING (company_name, variant)
WHERE rest.risk_level IS DISTINCT FROM usual.risk_level
