SELECT record_id, clean.severity AS severity, clean.confidence AS confidence
FROM (${parts/landed_checked})
