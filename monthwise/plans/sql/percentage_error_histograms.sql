WITH plausible AS (SELECT model_name, mape AS x FROM eval_results WHERE isfinite(mape) AND mape < 200),
ranges AS (
    SELECT model_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM plausible GROUP BY model_name
),
binned AS (
    SELECT model_name, x, least(29, floor(30 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin_no
    FROM plausible JOIN ranges USING (model_name)
)
SELECT model_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
    count(x) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (model_name, bin_no)
GROUP BY ALL
