SELECT 'completed' AS status,
    (SELECT count(*) FROM (${collect_feeds})) AS received_records,
    count(*) FILTER (place = 1) AS valid_records,
    (SELECT count(*) FROM (${collect_feeds})) - count(*) AS rejected_records,
    count(*) FILTER (place > 1) AS duplicate_records,
    count(DISTINCT company_name) FILTER (place = 1) AS companies_processed
FROM (${parts/collected_reports})
