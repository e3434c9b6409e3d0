SELECT round(avg(risk_score), 2) AS mean, round(quantile_cont(risk_score, 0.5), 2) AS median,
    round(stddev_pop(risk_score), 2) AS std_dev,
        round(quantile_cont(risk_score, 0.9), 2) AS percentile_90
FROM (${rescore_as_of})
HAVING count(*) > 0
