WITH logs AS (SELECT measure, ln(1 + x) AS x FROM (${measure_values}) WHERE indicator_unit = '-' AND x > -1),
ranges AS (
    SELECT measure, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM logs GROUP BY measure HAVING min(x) < max(x)
),
grid AS (
    SELECT *, lo + grid_no * (hi - lo) / 199 AS grid_x FROM (SELECT *, unnest(range(200))::INT AS grid_no FROM ranges)
),
heights AS (
    SELECT measure, grid_no, grid_x, bandwidth,
        avg(exp(-pow((grid_x - x) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS height
    FROM grid JOIN logs USING (measure) GROUP BY ALL
)
SELECT measure, grid_no, grid_x, bandwidth, if(height < 1e-12, 0, height) AS density FROM heights
