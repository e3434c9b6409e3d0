SELECT country, count(*) AS companies, count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium, count(*) FILTER (risk_level = 'LOW') AS low,
    avg(risk_score) AS mean_score,
    first(company_name ORDER BY risk_score DESC, company_name) AS top_company
FROM (SELECT DISTINCT company_name, lower(country) AS country FROM stored_events
    WHERE country <> '')
JOIN (${rescore_as_of}) USING (company_name)
GROUP BY ALL
