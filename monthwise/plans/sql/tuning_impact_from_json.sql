WITH figures AS (
    SELECT run_id, model_name, stage, max(value) FILTER (metric = 'MAE') AS mae, max(value) FILTER (metric = 'R²') AS r2
    FROM (${logged_metrics}) GROUP BY ALL
)
SELECT run_id, model_name, b.mae AS baseline_mae, t.mae AS tuned_mae, b.mae - t.mae AS mae_gain,
    100 * mae_gain / nullif(b.mae, 0) AS gain_pct, t.r2 - b.r2 AS r2_change,
    CASE WHEN gain_pct > 20 THEN 'excellent' WHEN gain_pct > 10 THEN 'good' WHEN gain_pct > 5 THEN 'moderate'
        ELSE 'limited' END AS verdict,
    gain_pct IS NOT NULL
        AND row_number() OVER (PARTITION BY run_id ORDER BY gain_pct DESC NULLS LAST, model_name) = 1 AS is_best
FROM figures b JOIN figures t USING (run_id, model_name)
WHERE b.stage = 'Baseline' AND t.stage = 'Tuned' AND b.mae IS NOT NULL AND t.mae IS NOT NULL
