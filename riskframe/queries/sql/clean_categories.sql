WITH sent_categories AS (SELECT category AS raw_category FROM raw_events)
SELECT raw_category, category, matched_by, count(*) AS record_count
FROM sent_categories JOIN (${parts/categories}) USING (raw_category)
GROUP BY ALL
