WITH known AS (${history}), stable AS (
    SELECT agency_name, indicator_name, model_name, origin_month
    FROM forecast_points AS point
    JOIN known USING (agency_name, indicator_name)
    WHERE known.yyyy_mm <= origin_month
    GROUP BY ALL
    HAVING bool_and(coalesce(isfinite(prediction), false)) AND max(abs(prediction)) <= least(1e10, 100 * max(actual))
), members AS (
    SELECT *
    FROM forecast_points
    JOIN stable USING (agency_name, indicator_name, model_name, origin_month)
    QUALIFY row_number() OVER (
        PARTITION BY agency_name, indicator_name, yyyy_mm, model_name ORDER BY origin_month DESC, point_id DESC
    ) = 1
)
SELECT agency_name, indicator_name, yyyy_mm, count(*) AS models, avg(prediction) AS consensus,
    max(prediction) - min(prediction) AS disagreement,
    min(lower_bound) FILTER (isfinite(lower_bound)) AS lowest_bound,
    max(upper_bound) FILTER (isfinite(upper_bound)) AS highest_bound,
    actual, actual - avg(prediction) AS residual
FROM members
LEFT JOIN known USING (agency_name, indicator_name, yyyy_mm)
GROUP BY agency_name, indicator_name, yyyy_mm, actual
