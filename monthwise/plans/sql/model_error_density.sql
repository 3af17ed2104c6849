WITH logs AS (SELECT model_name, ln(1 + mae) AS x FROM eval_results WHERE isfinite(mae) AND mae > -1),
ranges AS (
    SELECT model_name, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM logs GROUP BY model_name HAVING min(x) < max(x)
),
grid AS (
    SELECT *, lo + grid_no * (hi - lo) / 99 AS grid_x FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM ranges)
),
heights AS (
    SELECT model_name, grid_no, grid_x, bandwidth,
        avg(exp(-pow((grid_x - x) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS height
    FROM grid JOIN logs USING (model_name) GROUP BY ALL
)
SELECT model_name, grid_no, grid_x, bandwidth, if(height < 1e-12, 0, height) AS density FROM heights
