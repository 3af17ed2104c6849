WITH means AS (
    SELECT model_name, count(*) AS runs, avg(mae) AS mae FROM eval_results WHERE isfinite(mae) GROUP BY model_name
)
SELECT *, 100 * (1 - mae / (SELECT nullif(mae, 0) FROM means WHERE model_name = 'linear')) AS gain_pct FROM means
