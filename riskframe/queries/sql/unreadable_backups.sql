SELECT pull_id, CASE
    WHEN regexp_full_match(coalesce(body, ''), '${space}*') THEN 'empty'
    WHEN NOT regexp_matches(body, '^\s*\[') THEN 'not_an_array'
    WHEN NOT json_valid(body) THEN 'malformed'
END AS problem
FROM feed_snapshots
WHERE problem IS NOT NULL
