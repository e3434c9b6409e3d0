-- The valid rows of records, cleaned, with their event key and their place among its reports.
WITH passed AS (
    SELECT record_id, channel, received_at, unnest(clean)
    FROM (${parts/checked})
    WHERE failed_check IS NULL
),
keyed AS (
    SELECT *,
        lower(company_name) AS company_key,
        trim(regexp_replace(lower(description), '[^a-z0-9]+', ' ', 'g')) AS description_key,
        [company_key, category, description_key] AS event_key
    FROM passed
)
SELECT *, row_number() OVER (
    PARTITION BY event_key ORDER BY confidence DESC, severity DESC, published_at DESC, record_id
) AS place
FROM keyed
