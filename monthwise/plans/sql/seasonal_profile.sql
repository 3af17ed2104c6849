SELECT month(yyyy_mm)::INT AS month_of_year, count(*) AS n, avg(monthly_actual) AS mean_actual
FROM kpi_reports
WHERE indicator_unit = '%' AND yyyy_mm IS NOT NULL AND isfinite(monthly_actual)
GROUP BY month_of_year
