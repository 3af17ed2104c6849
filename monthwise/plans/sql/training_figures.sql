-- What each archived forecast's series looked like at the forecast's origin.
SELECT agency_name, indicator_name, origin_month, max(actual) AS highest, avg(actual) AS training_mean,
    list_avg(list(actual ORDER BY yyyy_mm DESC)[1:6]) AS recent_mean
FROM (SELECT DISTINCT agency_name, indicator_name, origin_month FROM forecast_points)
JOIN (${history}) USING (agency_name, indicator_name)
WHERE yyyy_mm <= origin_month
GROUP BY agency_name, indicator_name, origin_month
