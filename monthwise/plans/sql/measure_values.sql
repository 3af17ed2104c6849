-- One row per report and finite measure.
SELECT * FROM (
    SELECT report_id, agency_name, indicator_unit, coalesce(nullif(indicator_unit, ''), 'Unspecified') AS unit,
        unnest(['monthly_actual', 'monthly_target', 'ytd_actual', 'ytd_target']) AS measure,
        unnest([monthly_actual, monthly_target, ytd_actual, ytd_target]) AS x
    FROM kpi_reports
)
WHERE isfinite(x)
