SELECT received_at::DATE AS received_date, channel, count(*) AS received,
    count(failed_check) AS rejected,
    count(*) FILTER (place = 1) AS kept, count(*) FILTER (place > 1) AS duplicates,
    count(DISTINCT clean.company_name) FILTER (place = 1) AS companies,
    count(*) FILTER (failed_check = 'company') AS bad_company,
    count(*) FILTER (failed_check = 'category') AS bad_category,
    count(*) FILTER (failed_check = 'severity') AS bad_severity,
    count(*) FILTER (failed_check = 'confidence') AS bad_confidence,
    count(*) FILTER (failed_check = 'date') AS bad_date
FROM (${parts/landed_checked})
LEFT JOIN (SELECT record_id, place FROM (${parts/landed_reports})) USING (record_id)
GROUP BY ALL
