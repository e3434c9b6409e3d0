WITH found AS (
    SELECT search_id, count(stored_id) AS total,
        ceil(count(stored_id) / 50)::INTEGER AS total_pages,
        coalesce(list(stored_id ORDER BY stored_id) FILTER (stored_id IS NOT NULL), []) AS ids
    FROM (${check_event_searches}) LEFT JOIN (${search_events}) USING (search_id)
    WHERE status IN ('ok', 'unknown_category')
    GROUP BY ALL
)
SELECT search_id, page, total, total_pages, page < total_pages AS has_more,
    ids[page * 50 - 49:page * 50] AS stored_ids
FROM (SELECT *, unnest(generate_series(1, greatest(total_pages, 1)))::INTEGER AS page FROM found)
