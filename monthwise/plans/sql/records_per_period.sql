SELECT yyyy_mm, count(*) AS row_count FROM kpi_reports WHERE yyyy_mm IS NOT NULL GROUP BY yyyy_mm
