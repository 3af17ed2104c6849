WITH counted AS (SELECT * FROM (${measure_values}) WHERE indicator_unit = '-'),
scaled AS (
    SELECT measure, 'raw' AS scale, x FROM counted
    UNION ALL
    SELECT measure, 'log', ln(1 + x) FROM counted WHERE x > -1
),
ranges AS (
    SELECT measure, scale, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM scaled GROUP BY measure, scale
),
binned AS (
    SELECT measure, scale, x, least(49, floor(50 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin_no
    FROM scaled JOIN ranges USING (measure, scale)
)
SELECT measure, scale, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    count(x) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (measure, scale, bin_no)
GROUP BY ALL
