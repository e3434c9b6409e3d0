WITH sent_countries AS (SELECT country AS raw_country FROM raw_events)
SELECT raw_country, country, known, count(*) AS record_count
FROM sent_countries JOIN (${parts/countries}) USING (raw_country)
GROUP BY ALL
