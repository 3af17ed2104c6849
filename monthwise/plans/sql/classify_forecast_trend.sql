WITH steps AS (
    SELECT agency_name, indicator_name, model_name, origin_month, step, arg_max(prediction, point_id) AS prediction
    FROM forecast_points WHERE isfinite(prediction) GROUP BY ALL
),
paths AS (
    SELECT agency_name, indicator_name, model_name, origin_month, count(*) AS n, list(prediction ORDER BY step) AS v
    FROM steps GROUP BY ALL HAVING n >= 3
)
SELECT agency_name, indicator_name, model_name, origin_month, n,
    100 * list_sum([(i - (n + 1) / 2) * v[i] FOR i IN range(1, n + 1)]) * 12 / (n * (n + 1)) / nullif(v[1], 0)
        AS change_pct,
    100 * list_stddev_pop(v) / nullif(list_avg(v), 0) AS volatility_pct,
    5 + if(volatility_pct / 2 > 10, 10, volatility_pct / 2) AS threshold_pct,
    100 * (v[n] / nullif(v[1], 0) - 1) AS endpoint_pct,
    100 * (list_avg(v[n // 2 + 1:]) / nullif(list_avg(v[:n // 2]), 0) - 1) AS half_pct,
    if(abs(change_pct) >= threshold_pct, if(change_pct > 0, 'Increasing', 'Decreasing'), 'Stable') AS direction,
    if(abs(change_pct) >= threshold_pct, if(abs(change_pct) > 2 * threshold_pct, 'Strong', 'Moderate'), 'Stable')
        AS strength
FROM paths
