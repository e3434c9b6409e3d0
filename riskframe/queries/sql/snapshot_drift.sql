WITH both_sides AS (
    SELECT true AS is_live, * EXCLUDE (page) FROM (${scan_paged_feed})
    UNION ALL
    SELECT false, * FROM (${scan_feed_snapshots})
),
tallies AS (
    SELECT * EXCLUDE (is_live, record_no),
        count(*) FILTER (is_live) AS live, count(*) FILTER (NOT is_live) AS saved
    FROM both_sides
    GROUP BY ALL
)
SELECT pull_id,
    coalesce(sum(live), 0)::BIGINT AS live_records,
    coalesce(sum(saved), 0)::BIGINT AS snapshot_records,
    coalesce(sum(least(live, saved)), 0)::BIGINT AS shared_records,
    sum(greatest(live - saved, 0))::BIGINT AS live_only,
    sum(greatest(saved - live, 0))::BIGINT AS snapshot_only
FROM (${feed_pull_outcomes}) LEFT JOIN tallies USING (pull_id)
WHERE outcome = 'live'
GROUP BY ALL
