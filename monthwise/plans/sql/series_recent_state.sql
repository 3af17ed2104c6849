WITH series AS (
    SELECT agency_name, indicator_name, max(yyyy_mm) AS latest_month, list(actual ORDER BY yyyy_mm DESC) AS back
    FROM (${history}) GROUP BY ALL
)
SELECT agency_name, indicator_name, len(back) AS observations, latest_month, back[1] AS latest_actual,
    list_avg(back[1:6]) AS recent_mean,
    coalesce((5 * (back[1] - back[6]) + 3 * (back[2] - back[5]) + (back[3] - back[4])) / 35, 0) AS recent_slope,
    list_stddev_pop([back[i] - back[i + 1] FOR i IN range(1, len(back))]) AS volatility
FROM series
