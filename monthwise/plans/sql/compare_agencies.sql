WITH standings AS (
    SELECT indicator_name, agency_name, avg(monthly_actual) AS mean_actual, max(yyyy_mm) AS latest_month,
        last(monthly_actual ORDER BY yyyy_mm, report_id) AS latest_actual
    FROM (SELECT * REPLACE (${trimmed_name} AS indicator_name) FROM (${observed}))
    GROUP BY indicator_name, agency_name
    QUALIFY count(*) OVER (PARTITION BY indicator_name) >= 2
),
points AS (SELECT * REPLACE (${trimmed_name} AS indicator_name) FROM forecast_points WHERE isfinite(prediction))
SELECT s.*, p.yyyy_mm AS forecast_month, model_name, prediction AS next_forecast,
    if(latest_actual = 0, 0 * prediction, 100 * (prediction / latest_actual - 1)) AS change_pct
FROM standings s
LEFT JOIN points p ON p.agency_name = s.agency_name AND p.indicator_name = s.indicator_name AND p.yyyy_mm > latest_month
QUALIFY row_number() OVER (PARTITION BY s.indicator_name, s.agency_name ORDER BY p.yyyy_mm, point_id DESC) = 1
