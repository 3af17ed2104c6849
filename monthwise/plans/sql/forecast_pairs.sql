-- Finite predictions next to the actual of their month.
SELECT forecast_points.*, actual, actual - prediction AS residual
FROM forecast_points JOIN (${history}) USING (agency_name, indicator_name, yyyy_mm)
WHERE isfinite(prediction)
