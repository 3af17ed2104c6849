WITH scaled AS (
    SELECT report_id, 'raw' AS scale, measure, x FROM (${measure_values})
    UNION ALL
    SELECT report_id, 'log', measure, ln(1 + x) FROM (${measure_values}) WHERE indicator_unit = '-' AND x > -1
),
pairs AS (
    SELECT scale, a.measure AS measure_a, b.measure AS measure_b, a.x AS x, b.x AS y
    FROM scaled a JOIN scaled b USING (report_id, scale)
),
scales AS (
    SELECT unnest(['raw', 'log']) AS scale, ['monthly_actual', 'monthly_target', 'ytd_actual', 'ytd_target'] AS measures
),
cells AS (
    SELECT scale, measure_a, unnest(measures) AS measure_b FROM (SELECT *, unnest(measures) AS measure_a FROM scales)
)
SELECT scale, measure_a, measure_b, count(x) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM cells LEFT JOIN pairs USING (scale, measure_a, measure_b)
GROUP BY scale, measure_a, measure_b
