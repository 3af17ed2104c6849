-- The latest finite actual per series and month.
SELECT agency_name, indicator_name, yyyy_mm, report_id, monthly_actual AS actual, monthly_target, ytd_target
FROM (${observed})
QUALIFY report_id = max(report_id) OVER (PARTITION BY agency_name, indicator_name, yyyy_mm)
