WITH worded AS (
    SELECT *, count(*) OVER (PARTITION BY stored_id) AS size FROM (${parts/stored_words})
)
SELECT x.stored_id AS left_id, y.stored_id AS right_id,
    count(*) / (x.size + y.size - count(*)) AS similarity
FROM worded x JOIN worded y USING (company_key, category, word)
WHERE x.stored_id < y.stored_id
GROUP BY x.stored_id, y.stored_id, x.size, y.size
HAVING similarity >= 0.75
