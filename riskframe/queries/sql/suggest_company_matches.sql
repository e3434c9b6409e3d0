WITH sent_names AS (
    SELECT company_name AS raw_name FROM company_lookups UNION SELECT company_name
    FROM stored_events
),
name_keys AS (
    SELECT raw_name AS company_name, company_key FROM (${parts/company_names})
    WHERE company_key <> ''
),
spelled_keys AS (SELECT * FROM name_keys JOIN (${parts/single_byte_keys}) USING (company_key)),
known AS (
    SELECT company_key, spelled, count(*) AS event_count
    FROM stored_events JOIN spelled_keys USING (company_name)
    GROUP BY ALL
),
missed AS (
    SELECT company_key AS requested_key, spelled, count(DISTINCT lookup_id) AS lookups
    FROM company_lookups JOIN spelled_keys USING (company_name) ANTI JOIN known USING (company_key)
    GROUP BY ALL
),
near AS (
    SELECT *, levenshtein(missed.spelled, known.spelled)::INTEGER AS distance
    FROM missed JOIN known ON levenshtein(missed.spelled, known.spelled) <= 2
)
SELECT requested_key,
    row_number() OVER (PARTITION BY requested_key ORDER BY distance, event_count DESC,
        company_key)::INTEGER AS suggestion_no,
    company_key, distance, event_count, lookups
FROM near
QUALIFY suggestion_no <= 3
