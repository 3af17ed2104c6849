WITH named AS (
    SELECT * REPLACE (${trimmed_name} AS indicator_name)
    FROM kpi_reports
    WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL
), shared AS (
    SELECT indicator_name FROM named GROUP BY indicator_name HAVING count(DISTINCT agency_name) >= 2
)
SELECT report_id, agency_name, indicator_name,
    row_number() OVER (PARTITION BY agency_name ORDER BY yyyy_mm, report_id) AS seq, yyyy_mm,
    if(isfinite(monthly_actual), monthly_actual, NULL) AS monthly_actual,
    if(isfinite(monthly_target), monthly_target, NULL) AS monthly_target
FROM named
WHERE indicator_name = (SELECT min(indicator_name) FROM shared) AND yyyy_mm IS NOT NULL
