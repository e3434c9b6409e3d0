WITH outcomes AS (${feed_pull_outcomes})
SELECT * EXCLUDE (page), 'live' AS origin FROM (${scan_paged_feed})
WHERE pull_id IN (SELECT pull_id FROM outcomes WHERE outcome = 'live')
UNION ALL
SELECT *, 'backup' FROM (${scan_feed_snapshots})
WHERE pull_id IN (SELECT pull_id FROM outcomes WHERE outcome <> 'live')
