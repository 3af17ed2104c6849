-- Observations with twelve predecessors, and their features.
SELECT *,
    lag(actual, 1) OVER series AS m_act_lag1,
    lag(actual, 3) OVER series AS m_act_lag3,
    lag(actual, 12) OVER series AS m_act_lag12,
    avg(actual) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS m_act_roll3,
    avg(actual) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS m_act_roll6,
    avg(actual) OVER (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS m_act_roll12,
    year(yyyy_mm)::INT AS year, month(yyyy_mm)::INT AS month, quarter(yyyy_mm)::INT AS quarter
FROM (${history})
WINDOW series AS (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm)
QUALIFY row_number() OVER series > 12
