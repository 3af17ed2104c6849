SELECT count(*) AS row_count,
    count(DISTINCT nullif(agency_name, '')) AS agencies,
    count(DISTINCT nullif(indicator_name, '')) AS indicators,
    count(DISTINCT yyyy_mm) AS months, min(yyyy_mm) AS first_month, max(yyyy_mm) AS last_month,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM kpi_reports
