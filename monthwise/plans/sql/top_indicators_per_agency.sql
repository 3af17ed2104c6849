SELECT agency_name,
    row_number() OVER (PARTITION BY agency_name ORDER BY count(*) DESC, indicator_name)::INT AS indicator_rank,
    indicator_name, count(*) AS row_count
FROM kpi_reports
WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL
GROUP BY agency_name, indicator_name
QUALIFY indicator_rank <= 10
