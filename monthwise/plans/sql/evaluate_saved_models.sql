SELECT model_id, model_name, count(*) AS n, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    1 - mse / nullif(var_pop(actual), 0) AS r2, 100 * avg(abs(e / if(actual = 0, 1, actual))) AS mape,
    stddev_pop(e) AS residual_std
FROM (SELECT *, actual - prediction AS e FROM (${linear_scores}))
WHERE known_share >= 0.5 AND epoch(yyyy_mm) > (SELECT quantile_cont(epoch(yyyy_mm), 0.8) + 1e-3 FROM (${examples}))
GROUP BY model_id, model_name
