WITH rivals AS (
    SELECT 'stored' AS origin, stored_id AS origin_id, * EXCLUDE (stored_id) FROM (${parts/stored})
    UNION ALL
    SELECT 'new', * FROM (${validate_events})
)
SELECT origin, origin_id,
    CASE WHEN origin = 'stored' THEN 'kept'
         WHEN bool_or(origin = 'stored') OVER same_event THEN 'updated'
             ELSE 'inserted' END AS action,
    * EXCLUDE (origin, origin_id)
FROM rivals
WINDOW same_event AS (PARTITION BY lower(company_name), category,
    regexp_extract_all(lower(coalesce(description, '')), '[a-z0-9]+'))
QUALIFY row_number() OVER (
    same_event ORDER BY confidence DESC, severity DESC, published_at DESC, origin DESC,
        origin_id) = 1
