SELECT agency_name, indicator_name, model_name, count(*) AS n,
    avg(abs(residual)) AS mae, avg(residual * residual) AS mse, sqrt(mse) AS rmse, stddev_pop(residual) AS residual_std,
    if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2,
    100 * avg(abs(residual / nullif(actual, 0))) AS mape_skip,
    100 * avg(abs(residual / if(actual = 0, 1, actual))) AS mape_unit,
    100 * avg(abs(residual) / greatest(abs(actual), 1e-8)) AS mape_floor
FROM (${forecast_pairs})
GROUP BY agency_name, indicator_name, model_name
