WITH actuals AS (
    SELECT agency_name, ${trimmed_name} AS indicator_name, yyyy_mm, 'actual' AS kind, report_id AS id,
        monthly_actual AS amount, monthly_target AS target
    FROM kpi_reports
    WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND yyyy_mm IS NOT NULL
),
forecasts AS (
    SELECT agency_name, indicator_name, yyyy_mm, 'forecast' AS kind, point_id AS id, model_name,
        prediction AS amount, lower_bound, upper_bound
    FROM (SELECT * REPLACE (${trimmed_name} AS indicator_name) FROM forecast_points)
    SEMI JOIN actuals USING (agency_name, indicator_name)
    QUALIFY origin_month = max(origin_month) OVER (PARTITION BY agency_name, indicator_name, model_name)
)
SELECT agency_name, indicator_name,
    row_number() OVER (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm, kind = 'forecast', id) AS seq,
    yyyy_mm, kind, model_name,
    if(isfinite(amount), amount, NULL) AS amount, if(isfinite(target), target, NULL) AS target,
    if(isfinite(lower_bound), lower_bound, NULL) AS lower_bound,
    if(isfinite(upper_bound), upper_bound, NULL) AS upper_bound
FROM (FROM actuals UNION ALL BY NAME FROM forecasts)
