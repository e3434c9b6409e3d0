WITH clean_events AS (${publish_clean_events}) SELECT * FROM (${parts/profiles})
