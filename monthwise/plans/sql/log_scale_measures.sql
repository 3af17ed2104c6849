SELECT report_id, agency_name, indicator_name, yyyy_mm,
    if(isfinite(monthly_actual) AND monthly_actual > -1, ln(1 + monthly_actual), NULL) AS log_monthly_actual,
    if(isfinite(monthly_target) AND monthly_target > -1, ln(1 + monthly_target), NULL) AS log_monthly_target,
    if(isfinite(ytd_actual) AND ytd_actual > -1, ln(1 + ytd_actual), NULL) AS log_ytd_actual,
    if(isfinite(ytd_target) AND ytd_target > -1, ln(1 + ytd_target), NULL) AS log_ytd_target
FROM kpi_reports
WHERE indicator_unit = '-'
