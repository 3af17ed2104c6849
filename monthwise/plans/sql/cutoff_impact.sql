WITH counts AS (
    SELECT 'agency' AS scope, agency_name, count(*) AS row_count,
        count(*) FILTER (yyyy_mm > DATE '2017-03-31') AS removed
    FROM kpi_reports WHERE agency_name IS NOT NULL GROUP BY agency_name
    UNION ALL
    SELECT 'all', '', count(*), count(*) FILTER (yyyy_mm > DATE '2017-03-31') FROM kpi_reports
)
SELECT *, row_count - removed AS kept, 100 * removed / nullif(row_count, 0) AS removed_pct,
    if(scope = 'agency', row_number() OVER (PARTITION BY scope ORDER BY removed / row_count DESC, agency_name), NULL)
        AS impact_rank
FROM counts
