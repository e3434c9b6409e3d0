WITH links AS (
    SELECT unnest([left_id, right_id]) AS a, unnest([right_id, left_id]) AS b
    FROM (${similar_description_pairs})
),
clean_events AS (
    SELECT e.*, count(*) OVER story AS reports
    FROM (${parts/stored}) e LEFT JOIN (${parts/components}) ON node = stored_id
    WINDOW story AS (PARTITION BY coalesce(component, stored_id))
    QUALIFY row_number() OVER (
        story ORDER BY confidence DESC, severity DESC, published_at DESC, stored_id) = 1
)
SELECT company_name, event_count AS story_count, sum(reports)::BIGINT AS report_count, risk_score,
    risk_level
FROM (${parts/profiles}) JOIN clean_events USING (company_name)
GROUP BY ALL
