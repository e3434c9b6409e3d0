-- Each stored event's words, with how often it has them.
SELECT stored_id, lower(company_name) AS company_key, category, word, count(*) AS occurrences
FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS word
    FROM stored_events)
GROUP BY ALL
