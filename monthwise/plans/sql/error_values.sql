-- One row per backtest run and finite error metric.
SELECT * FROM (
    SELECT model_type, model_name, unnest(['mae', 'rmse', 'mape']) AS metric, unnest([mae, rmse, mape]) AS x
    FROM eval_results
)
WHERE isfinite(x)
