WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY yyyy_mm, agency_name, indicator_name) <= count(*) OVER () * 4 // 5 AS is_train
    FROM (${examples})
), predicted AS (
    SELECT baseline, actual, actual - CASE baseline
        WHEN 'target' THEN if(isfinite(monthly_target), nullif(monthly_target, 0), NULL)
        WHEN 'last_value' THEN m_act_lag1
        WHEN 'seasonal' THEN m_act_lag12
        ELSE (SELECT median(actual) FROM numbered WHERE is_train)
    END AS error
    FROM (VALUES ('target'), ('last_value'), ('seasonal'), ('training_median')) AS baselines (baseline)
    LEFT JOIN numbered ON NOT is_train
)
SELECT baseline, count(error) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    100 * avg(abs(error / nullif(actual, 0))) AS mape
FROM predicted
GROUP BY baseline
