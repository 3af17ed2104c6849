-- Reports that name a series and a month and carry a finite actual.
SELECT * FROM kpi_reports
WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND yyyy_mm IS NOT NULL AND isfinite(monthly_actual)
