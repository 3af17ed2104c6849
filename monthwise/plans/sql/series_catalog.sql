SELECT agency_name, indicator_name, count(*) AS row_count, count(x) AS actuals,
    CASE WHEN actuals = 0 THEN 'empty' WHEN actuals < 12 THEN 'thin' ELSE 'usable' END AS status,
    actuals >= 24 AS is_viable,
    contains(indicator_name, '% ') OR contains(lower(indicator_name), 'percent')
        OR coalesce(max(x) <= 100 AND avg(x) > 50, false) AS percentage_global,
    coalesce(min(x) >= 0 AND max(x) <= 100 AND avg(x) > 50, false) AS percentage_series
FROM (
    SELECT agency_name, ${trimmed_name} AS indicator_name, if(isfinite(monthly_actual), monthly_actual, NULL) AS x
    FROM kpi_reports
)
WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL
GROUP BY agency_name, indicator_name
