WITH reports AS (
    SELECT *, channel = 'CSV' AND received_at::DATE BETWEEN '2026-07-18' AND '2026-07-20' AS faulty
    FROM (${parts/landed_reports})
),
survivors AS (
    SELECT * FROM reports WHERE NOT faulty QUALIFY place = min(place) OVER (PARTITION BY event_key)
),
earlier AS (WITH clean_events AS (FROM reports WHERE place = 1) FROM (${parts/profiles})),
later AS (WITH clean_events AS (FROM survivors) FROM (${parts/profiles}))
SELECT gone.record_id, gone.company_name,
    if(survivors.record_id IS NULL, 'deleted', 'replaced') AS action,
    survivors.record_id AS successor_id,
    earlier.risk_score AS old_score, later.risk_score AS new_score
FROM reports gone
LEFT JOIN survivors USING (event_key)
JOIN earlier ON earlier.company_name = gone.company_name
LEFT JOIN later ON later.company_name = gone.company_name
WHERE gone.faulty AND gone.place = 1
