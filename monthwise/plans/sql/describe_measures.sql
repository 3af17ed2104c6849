SELECT measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest(['monthly_actual', 'monthly_target', 'ytd_actual', 'ytd_target']) AS measure)
LEFT JOIN (${measure_values}) USING (measure)
GROUP BY measure
