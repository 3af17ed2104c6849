WITH used AS (
    SELECT *, count(*) OVER forecast AS steps, stddev_pop(prediction) OVER forecast AS spread
    FROM forecast_points
    WHERE isfinite(prediction)
    WINDOW forecast AS (PARTITION BY agency_name, indicator_name, model_name, origin_month)
    QUALIFY NOT coalesce(isfinite(lower_bound) AND isfinite(upper_bound), false)
)
SELECT point_id,
    CASE WHEN model_name IN ('trend_season', 'sarima') THEN 'share' WHEN steps = 1 THEN 'single'
        ELSE 'spread' END AS margin_rule,
    prediction,
    CASE margin_rule WHEN 'share' THEN 0.1 * abs(prediction) WHEN 'single' THEN 0.15 * abs(prediction)
        ELSE 1.2 * spread END AS margin,
    greatest(0, prediction - margin) AS lower_bound, greatest(0, prediction + margin) AS upper_bound
FROM used
