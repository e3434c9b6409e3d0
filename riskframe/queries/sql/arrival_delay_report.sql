WITH delays AS (
    SELECT channel, source, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay,
        received_at::DATE - published_at::DATE AS age
    FROM (${parts/landed_reports})
)
SELECT channel, source, count(*) AS record_count, quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.9) AS p90_delay, count(*) FILTER (age < 0) AS future_dated,
    count(*) FILTER (age BETWEEN 8 AND 30) AS aged_8_to_30,
        count(*) FILTER (age > 30) AS aged_over_30
FROM delays
GROUP BY ALL
