WITH means AS (SELECT model_name, avg(mae) AS mean_mae FROM eval_results WHERE isfinite(mae) GROUP BY model_name)
SELECT count(*) AS runs, count(DISTINCT kpi_name) AS kpis, count(DISTINCT split_id) AS splits,
    count(DISTINCT model_name) FILTER (model_type = 'ML') AS ml_models,
    count(DISTINCT model_name) FILTER (model_type = 'TS') AS ts_models,
    avg(n_train) AS mean_n_train, avg(n_test) AS mean_n_test,
    (SELECT model_name FROM means ORDER BY mean_mae, model_name LIMIT 1) AS best_model,
    (SELECT min(mean_mae) FROM means) AS best_mae,
    (SELECT 100 * (max(mean_mae) - min(mean_mae)) / nullif(max(mean_mae), 0) FROM means) AS gain_over_worst_pct,
    avg(mae) FILTER (model_type = 'ML' AND isfinite(mae)) AS ml_mae,
    avg(mae) FILTER (model_type = 'TS' AND isfinite(mae)) AS ts_mae,
    100 * (ts_mae - ml_mae) / nullif(ts_mae, 0) AS ml_gain_pct,
    CASE WHEN ml_mae < ts_mae THEN 'ML' WHEN ml_mae >= ts_mae THEN 'TS' END AS winner
FROM eval_results
