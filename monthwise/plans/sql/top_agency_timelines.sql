WITH ranks AS (
    SELECT agency_name, row_number() OVER (ORDER BY count(*) DESC, agency_name)::INT AS agency_rank
    FROM kpi_reports WHERE agency_name IS NOT NULL GROUP BY agency_name
)
SELECT report_id, agency_rank, agency_name, indicator_name, yyyy_mm,
    if(isfinite(monthly_actual), monthly_actual, NULL) AS monthly_actual
FROM kpi_reports JOIN ranks USING (agency_name)
WHERE agency_rank <= 10 AND yyyy_mm <= DATE '2017-03-31'
