WITH clean_events AS (SELECT * FROM (${parts/collected_reports}) WHERE place = 1)
SELECT * FROM (${parts/profiles})
