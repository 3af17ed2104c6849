SELECT indicator_unit, indicator_name,
    median(monthly_target) FILTER (isfinite(monthly_target) AND monthly_target <> 0) AS monthly_target_median,
    median(ytd_target) FILTER (isfinite(ytd_target) AND ytd_target <> 0) AS ytd_target_median
FROM kpi_reports
WHERE indicator_unit IS NOT NULL AND indicator_name IS NOT NULL
GROUP BY indicator_unit, indicator_name
