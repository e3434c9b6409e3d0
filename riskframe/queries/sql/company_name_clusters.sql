WITH name_keys AS (
    SELECT company_key, sum(record_count)::BIGINT AS record_count
    FROM (${clean_company_names})
    WHERE company_key <> ''
    GROUP BY ALL
),
long_keys AS (SELECT * FROM (${parts/single_byte_keys}) WHERE length(company_key) >= 8),
links AS (
    SELECT x.company_key AS a, y.company_key AS b
    FROM long_keys x
    JOIN long_keys y
        ON abs(length(x.spelled) - length(y.spelled)) <= 1 AND levenshtein(x.spelled, y.spelled) = 1
)
SELECT company_key, record_count,
    first(company_key) OVER (together ORDER BY record_count DESC, company_key) AS canonical_key,
    count(*) OVER together AS cluster_keys,
    (sum(record_count) OVER together)::BIGINT AS cluster_records
FROM name_keys LEFT JOIN (${parts/components}) ON node = company_key
WINDOW together AS (PARTITION BY coalesce(component, company_key))
