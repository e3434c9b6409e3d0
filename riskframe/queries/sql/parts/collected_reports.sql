WITH records AS (
    SELECT *, row_number() OVER (ORDER BY channel, batch_id, record_no) AS record_id,
        NULL AS received_at
    FROM (${collect_feeds})
)
SELECT * FROM (${parts/reports})
