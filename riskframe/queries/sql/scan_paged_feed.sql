WITH bodies AS (
    SELECT pull_id, page, body, '$.results' AS path FROM (${parts/walked_pages})
    WHERE body IS NOT NULL
)
SELECT * FROM (${parts/json_records})
