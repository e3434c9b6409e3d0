SELECT (SELECT count(*) FROM raw_events) AS received_records,
    count(*) FILTER (place = 1) AS valid_records,
    (SELECT count(*) FROM (${quarantine_rejects})) AS rejected_records,
    count(*) FILTER (place > 1) AS duplicate_records,
    count(DISTINCT company_name) FILTER (place = 1) AS companies_processed
FROM (${parts/landed_reports})
