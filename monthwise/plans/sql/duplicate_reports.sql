SELECT min(report_id) AS first_report_id, max(report_id) AS last_report_id, agency_name, indicator_name, yyyy_mm,
    count(*) AS reports,
    count(DISTINCT (
        indicator_seq, parent_seq, description, category, frequency, desired_change, indicator_unit, decimal_places,
        period_year, period_month, ytd_target, ytd_actual, monthly_target, monthly_actual
    )) AS versions,
    reports - versions AS exact_repeats
FROM kpi_reports
GROUP BY agency_name, indicator_name, yyyy_mm
HAVING count(*) > 1
