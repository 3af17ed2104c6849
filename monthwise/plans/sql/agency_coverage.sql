SELECT agency_name, count(*) AS row_count, count(DISTINCT indicator_name) AS indicators,
    min(yyyy_mm) AS first_month, max(yyyy_mm) AS last_month,
    round((last_month - first_month) / 30.44::DOUBLE, 1) AS span_months,
    (max(last_month) OVER () - last_month) / 365.25::DOUBLE AS years_behind
FROM kpi_reports
WHERE agency_name IS NOT NULL AND yyyy_mm IS NOT NULL
GROUP BY agency_name
