WITH pairs AS (
    SELECT model_name, unnest(['mae', 'rmse', 'mape']) AS metric,
        unnest([b.test_mae, b.test_rmse, b.test_mape]) AS baseline,
        unnest([t.test_mae, t.test_rmse, t.test_mape]) AS tuned
    FROM (${latest_fits}) b JOIN (${latest_fits}) t USING (agency_name, indicator_name, model_name)
    WHERE b.stage = 'Baseline' AND t.stage = 'Tuned'
)
SELECT model_name, metric, count(*) AS pairs, avg(baseline) AS baseline_mean, avg(tuned) AS tuned_mean,
    avg(100 * (baseline - tuned) / nullif(baseline, 0)) AS mean_gain_pct,
    count(*) FILTER (tuned < baseline) AS improved, 100 * improved / count(*) AS improved_pct
FROM pairs
WHERE isfinite(baseline) AND isfinite(tuned)
GROUP BY model_name, metric
