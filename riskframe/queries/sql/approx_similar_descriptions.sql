WITH word_sets AS (
    SELECT stored_id, company_key, list(word ORDER BY word) AS words FROM (${parts/stored_words})
    GROUP BY ALL
),
texts AS (SELECT * FROM word_sets QUALIFY row_number() OVER (PARTITION BY words
    ORDER BY stored_id) = 1),
worded AS (SELECT stored_id, company_key, len(words) AS size, unnest(words) AS word FROM texts)
SELECT x.stored_id AS left_id, y.stored_id AS right_id,
    count(*) / (x.size + y.size - count(*)) AS similarity,
    bool_and(x.company_key = y.company_key) AS same_company
FROM worded x JOIN worded y USING (word)
WHERE x.stored_id < y.stored_id
GROUP BY x.stored_id, y.stored_id, x.size, y.size
HAVING similarity >= 0.8
