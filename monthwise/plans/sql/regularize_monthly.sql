WITH reported AS (
    SELECT agency_name, indicator_name, yyyy_mm, count(*) AS reports
    FROM kpi_reports
    WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND yyyy_mm IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT agency_name, indicator_name,
        unnest(generate_series(min(yyyy_mm), max(yyyy_mm), INTERVAL 1 MONTH))::DATE AS yyyy_mm
    FROM reported GROUP BY agency_name, indicator_name
)
SELECT agency_name, indicator_name, yyyy_mm, coalesce(reported.reports, 0) AS reports,
    reported.reports IS NULL AS is_gap, actual AS monthly_actual,
    coalesce(last_value(actual IGNORE NULLS) OVER (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm), 0)
        AS filled_actual
FROM calendar
LEFT JOIN reported USING (agency_name, indicator_name, yyyy_mm)
LEFT JOIN (${history}) USING (agency_name, indicator_name, yyyy_mm)
