WITH targets AS (
    SELECT * FROM kpi_reports
    WHERE isfinite(monthly_target) AND monthly_target <> 0
    QUALIFY report_id = max(report_id) OVER (PARTITION BY agency_name, indicator_name, yyyy_mm)
)
SELECT point_id, prediction, monthly_target, desired_change,
    (prediction - monthly_target) * if(desired_change = 'Decrease', -1, 1) AS gap
FROM forecast_points JOIN targets USING (agency_name, indicator_name, yyyy_mm)
WHERE isfinite(prediction)
