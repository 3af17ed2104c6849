SELECT model_name, step, count(*) AS n, avg(abs(residual)) AS mae,
    median(100 * abs(residual / nullif(actual, 0))) AS median_ape,
    count(*) FILTER (has_band) AS banded,
    count(*) FILTER (has_band AND actual BETWEEN lower_bound AND upper_bound) / nullif(banded, 0) AS coverage
FROM (SELECT *, isfinite(lower_bound) AND isfinite(upper_bound) AS has_band FROM (${forecast_pairs}))
GROUP BY model_name, step
