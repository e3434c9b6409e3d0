-- Each row of records, with its cleaned values in the struct clean and its first failed check.
WITH sent_names AS (SELECT company_name AS raw_name FROM records),
sent_categories AS (SELECT category AS raw_category FROM records),
sent_countries AS (SELECT country AS raw_country FROM records),
sent_times AS (SELECT published_at AS raw_time FROM records),
numbers AS (
    SELECT text, try_cast(regexp_extract(
        text, '^${space}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)${space}*$', 1) AS DOUBLE) AS number
    FROM (SELECT severity AS text FROM records UNION SELECT confidence FROM records)
),
sourced AS (SELECT * REPLACE (coalesce(nullif(source, ''), channel) AS source) FROM records),
cleaned AS (
    SELECT r.*, {
        event_id: regexp_replace(coalesce(r.event_id, ''), '^${space}+|${space}+$', '', 'g'),
        company_name: n.company_name,
        category: c.category,
        severity: CASE WHEN trunc(s.number) BETWEEN 1 AND 5 THEN trunc(s.number)::INTEGER END,
        confidence: CASE WHEN f.number BETWEEN 0 AND 1 THEN f.number END,
        published_at: t.published_ts,
        country: coalesce(o.country, ''),
        source: regexp_replace(r.source, '^${space}+|${space}+$', '', 'g'),
        description: regexp_replace(coalesce(r.description, ''), '^${space}+|${space}+$', '', 'g')
    } AS clean
    FROM sourced r
    LEFT JOIN (${parts/company_names}) n ON n.raw_name = r.company_name
    LEFT JOIN (${parts/categories}) c ON c.raw_category = r.category
    LEFT JOIN (${parts/countries}) o ON o.raw_country = r.country
    LEFT JOIN (${parts/times}) t ON t.raw_time = r.published_at
    LEFT JOIN numbers s ON s.text = r.severity
    LEFT JOIN numbers f ON f.text = r.confidence
)
SELECT *, CASE
    WHEN regexp_full_match(coalesce(company_name, ''), '${space}*') THEN 'company'
    WHEN clean.category IS NULL THEN 'category'
    WHEN clean.severity IS NULL THEN 'severity'
    WHEN clean.confidence IS NULL THEN 'confidence'
    WHEN clean.published_at IS NULL THEN 'date'
END AS failed_check
FROM cleaned
