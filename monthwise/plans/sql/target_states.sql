-- Each agency's numbers of reports and of unset monthly targets.
SELECT agency_name, count(*) AS row_count,
    count(*) FILTER (monthly_target IS NULL OR isnan(monthly_target) OR monthly_target = 0) AS unset_count
FROM kpi_reports
WHERE agency_name IS NOT NULL
GROUP BY agency_name
