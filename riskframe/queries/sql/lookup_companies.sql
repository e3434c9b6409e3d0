WITH sent_names AS (
    SELECT company_name AS raw_name FROM company_lookups UNION SELECT company_name
    FROM stored_events
),
name_keys AS (SELECT raw_name AS company_name, company_key FROM (${parts/company_names})),
requests AS (SELECT lookup_id, company_key FROM company_lookups LEFT
    JOIN name_keys USING (company_name)),
known AS (SELECT * FROM (${rescore_as_of}) JOIN name_keys USING (company_name))
SELECT lookup_id, company_name IS NOT NULL AS found, company_name AS name, risk_score, risk_level,
    event_count, top_categories
FROM requests LEFT JOIN known USING (company_key)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY company_name) = 1
