-- Each row of clean_events with its weight and score on the default date.
WITH dated AS (SELECT *, DATE '2026-07-24' AS as_of FROM clean_events)
SELECT * FROM (${parts/dated_scores})
