WITH means AS (
    SELECT agency_name, kpi_name, model_name, avg(mae) AS mae FROM eval_results WHERE isfinite(mae) GROUP BY ALL
),
podium AS (
    SELECT agency_name, kpi_name, model_name AS champion, mae AS champion_mae,
        lead(model_name) OVER ranking AS runner_up, lead(mae) OVER ranking AS runner_up_mae
    FROM means
    WINDOW ranking AS (PARTITION BY agency_name, kpi_name ORDER BY printf('%.8e', mae)::DOUBLE, model_name)
    QUALIFY row_number() OVER ranking = 1
),
newest AS (
    SELECT agency_name, indicator_name AS kpi_name, model_name AS champion, yyyy_mm AS forecast_month, prediction
    FROM forecast_points
    WHERE isfinite(prediction)
    QUALIFY row_number()
        OVER (PARTITION BY agency_name, indicator_name, model_name ORDER BY origin_month DESC, step, point_id DESC) = 1
)
SELECT podium.*, 100 * (runner_up_mae - champion_mae) / nullif(runner_up_mae, 0) AS lead_pct, forecast_month, prediction
FROM podium LEFT JOIN newest USING (agency_name, kpi_name, champion)
