SELECT coalesce(nullif(indicator_unit, ''), 'Unspecified') AS unit, count(*) AS row_count,
    count(*) FILTER (monthly_target = 0) AS zero_monthly,
    count(*) FILTER (ytd_target = 0) AS zero_ytd,
    count(*) FILTER (monthly_target = 0 OR ytd_target = 0) AS zero_either,
    100 * zero_either / row_count AS zero_either_pct
FROM kpi_reports
GROUP BY unit
