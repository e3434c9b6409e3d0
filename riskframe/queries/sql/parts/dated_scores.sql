-- Each row of dated with its weight and score on the date in its column as_of.
SELECT *,
    CASE WHEN as_of - published_at::DATE <= 7 THEN 1.0
         WHEN as_of - published_at::DATE <= 30 THEN 0.8 ELSE 0.6 END AS weight,
    least(round(severity * 2000 * weight * confidence::VARCHAR::DECIMAL(23, 22)), 10000)::BIGINT
        AS cents,
    weight::DOUBLE AS recency_weight,
    cents / 100 AS event_risk_score
FROM dated
