SELECT indicator_name, count(DISTINCT agency_name) AS agency_count,
    list(DISTINCT agency_name ORDER BY agency_name) AS agencies, count(*) AS row_count
FROM (SELECT agency_name, ${trimmed_name} AS indicator_name FROM kpi_reports)
WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL
GROUP BY indicator_name
HAVING agency_count >= 2
