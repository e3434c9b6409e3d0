SELECT record_id, clean.published_at AS published_ts FROM (${parts/landed_checked})
