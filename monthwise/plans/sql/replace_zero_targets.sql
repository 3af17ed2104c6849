WITH targets AS (
    SELECT report_id, indicator_unit, indicator_name, indicator_unit IN ('%', '-') AS covered,
        if(isfinite(monthly_target), monthly_target, NULL) AS monthly, if(isfinite(ytd_target), ytd_target, NULL) AS ytd
    FROM kpi_reports
),
medians AS (
    SELECT indicator_unit, indicator_name, median(nullif(monthly, 0)) AS usual_monthly,
        median(nullif(ytd, 0)) AS usual_ytd
    FROM targets GROUP BY ALL
)
SELECT report_id,
    monthly AS monthly_target, if(covered AND monthly = 0, usual_monthly, monthly) AS monthly_target_imputed,
    ytd AS ytd_target, if(covered AND ytd = 0, usual_ytd, ytd) AS ytd_target_imputed,
    coalesce(covered AND (monthly = 0 OR ytd = 0), false) AS zero_target_flag,
    coalesce(monthly, 0) = 0 AS target_unset
FROM targets LEFT JOIN medians USING (indicator_unit, indicator_name)
