WITH most_frequent AS (
    SELECT indicator_name FROM kpi_raw WHERE indicator_name IS NOT NULL
    GROUP BY indicator_name ORDER BY count(*) DESC, indicator_name LIMIT 25
)
SELECT row_id, agency_name, indicator_name, yyyy_mm,
    year(yyyy_mm)::INT AS year, month(yyyy_mm)::INT AS month, quarter(yyyy_mm)::INT AS quarter,
    monthly_actual, monthly_target, ytd_actual, ytd_target,
    lag(monthly_actual, 1) OVER series AS m_act_lag1,
    lag(monthly_actual, 3) OVER series AS m_act_lag3,
    lag(monthly_actual, 12) OVER series AS m_act_lag12,
    avg(monthly_actual) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS m_act_roll3,
    avg(monthly_actual) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS m_act_roll6,
    avg(monthly_actual) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS m_act_roll12,
    'AGENCY_' || agency_name AS agency_flag,
    'IND_' || if(indicator_name IN (FROM most_frequent), indicator_name, 'OTHER') AS indicator_flag
FROM (${clean_panel})
WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL AND yyyy_mm IS NOT NULL
WINDOW series AS (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm, row_id)
QUALIFY count(monthly_actual) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12
