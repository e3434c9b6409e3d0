SELECT min(file_id) AS first_file_id, count(*) AS deliveries,
    count(DISTINCT file_name) AS file_names,
    make_timestamp(epoch_us(min(delivered_at))) AS first_delivered,
    make_timestamp(epoch_us(max(delivered_at))) AS last_delivered
FROM csv_files
WHERE body <> ''
GROUP BY body
HAVING count(*) > 1
