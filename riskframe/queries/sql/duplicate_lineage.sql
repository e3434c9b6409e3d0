WITH reports AS (${parts/landed_reports})
SELECT loser.record_id, winner.record_id AS winner_id,
    CASE WHEN loser.confidence <> winner.confidence THEN 'confidence'
         WHEN loser.severity <> winner.severity THEN 'severity'
         WHEN loser.published_at <> winner.published_at THEN 'published_at'
         ELSE 'first_received' END AS decided_by,
    loser.event_id <> '' AND loser.event_id = winner.event_id AS same_event_id,
    loser.channel <> winner.channel AS cross_channel,
    loser.country <> '' AND winner.country = '' AS country_lost
FROM reports loser JOIN reports winner USING (event_key)
WHERE loser.place > 1 AND winner.place = 1
