WITH placed AS (
    SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY agency_name, unit, measure) AS q,
        x BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
    FROM (${measure_values})
    WHERE agency_name IS NOT NULL
)
SELECT agency_name, unit, measure, count(*) AS n, q[1] AS q1, q[2] AS q2, q[3] AS q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM placed
GROUP BY ALL
