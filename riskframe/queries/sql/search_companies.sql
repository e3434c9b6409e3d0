WITH located AS (
    SELECT company_name, list(lower(country)) FILTER (country <> '') AS countries
    FROM stored_events
    GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id
    ORDER BY company_name)::INTEGER AS result_no, p.*
FROM (${rescore_as_of}) p
JOIN located USING (company_name)
JOIN company_searches s
    ON (coalesce(s.risk_level, '') = '' OR upper(s.risk_level) = p.risk_level)
    AND coalesce(risk_score >= minimum_score, true)
    AND (coalesce(country, '') = ''
        OR list_contains(countries,
            lower(regexp_replace(country, '^${space}+|${space}+$', '', 'g'))))
QUALIFY row_limit <= 0 OR result_no <= coalesce(row_limit, 100)
