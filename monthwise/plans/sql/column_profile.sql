WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (report_id, received_at))::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(isnan(monthly_actual), NULL, if(monthly_actual = 0, 0, monthly_actual)) AS monthly_actual,
            if(isnan(monthly_target), NULL, if(monthly_target = 0, 0, monthly_target)) AS monthly_target,
            if(isnan(ytd_actual), NULL, if(ytd_actual = 0, 0, ytd_actual)) AS ytd_actual,
            if(isnan(ytd_target), NULL, if(ytd_target = 0, 0, ytd_target)) AS ytd_target
        )
        FROM kpi_reports
    )
),
cells AS (FROM texts UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
listed AS (SELECT column_name FROM (DESCRIBE kpi_reports) WHERE column_name NOT IN ('report_id', 'received_at'))
SELECT column_name, (SELECT count(*) FROM kpi_reports) AS row_count,
    (SELECT count(*) FROM kpi_reports) - count(cell) AS missing,
    count(DISTINCT cell) AS distinct_values, count(DISTINCT cell) <= 1 AS is_constant
FROM listed LEFT JOIN cells USING (column_name)
GROUP BY column_name
