WITH sent_names AS (SELECT company_name AS raw_name FROM raw_events)
SELECT raw_name, company_name, company_key, count(*) AS record_count
FROM sent_names JOIN (${parts/company_names}) USING (raw_name)
GROUP BY ALL
