WITH levels AS (
    SELECT agency_name, indicator_name, max(actual) <= 100 AND avg(actual) > 50 AS below_hundred
    FROM (${history}) GROUP BY agency_name, indicator_name
),
clipped AS (
    SELECT *,
        contains(indicator_name, '% ') OR contains(lower(indicator_name), 'percent')
            OR coalesce(below_hundred, false) AS is_percentage,
        [if(isfinite(v), greatest(0, if(is_percentage, least(100, v), v)), NULL)
            FOR v IN [prediction, lower_bound, upper_bound]] AS x
    FROM forecast_points LEFT JOIN levels USING (agency_name, indicator_name)
),
widths AS (
    SELECT *, avg(x[3] - x[2]) OVER (PARTITION BY agency_name, indicator_name, model_name, origin_month) AS w
    FROM clipped
)
SELECT point_id, is_percentage, x[1] AS prediction,
    if(is_percentage AND w < 0.5 AND x[2] IS NOT NULL, greatest(0, x[2] - (0.5 - w) / 2), x[2]) AS lower_bound,
    if(is_percentage AND w < 0.5 AND x[3] IS NOT NULL, least(100, x[3] + (0.5 - w) / 2), x[3]) AS upper_bound
FROM widths
