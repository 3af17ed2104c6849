SELECT point_id,
    bool_or(prediction IS NULL OR NOT isfinite(prediction) OR abs(prediction) > 1e10 OR abs(prediction) > 100 * highest)
        OVER (PARTITION BY agency_name, indicator_name, model_name, origin_month) AS is_unstable,
    greatest(0, if(is_unstable, recent_mean, prediction)) AS prediction
FROM forecast_points JOIN (${training_figures}) USING (agency_name, indicator_name, origin_month)
