WITH records AS (SELECT *, 'CSV' AS channel FROM (${scan_csv_files}))
SELECT file_id, count(*) AS received, count(*) - count(failed_check) AS passed,
    count(failed_check) AS rejected,
    max(clean.published_at) FILTER (failed_check IS NULL) AS latest_published
FROM (${parts/checked})
GROUP BY ALL
