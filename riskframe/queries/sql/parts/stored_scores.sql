WITH clean_events AS (${parts/stored}) SELECT * FROM (${parts/scores})
