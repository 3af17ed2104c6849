SELECT breakdown, group_label, model_name, count(*) AS runs,
    avg(mae) FILTER (isfinite(mae)) AS mean_mae,
    avg(rmse) FILTER (isfinite(rmse)) AS mean_rmse,
    avg(mape) FILTER (isfinite(mape)) AS mean_mape
FROM (
    SELECT *, unnest(['kpi', 'split']) AS breakdown, unnest([kpi_name, split_id::VARCHAR]) AS group_label
    FROM eval_results
)
GROUP BY ALL
