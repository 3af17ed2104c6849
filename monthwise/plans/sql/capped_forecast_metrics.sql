WITH scored AS (
    SELECT agency_name, indicator_name, model_name, origin_month, highest, count(*) AS n,
        [avg(abs(residual)), sqrt(avg(residual * residual)), 100 * avg(abs(residual / nullif(actual, 0)))] AS raw,
        [avg(abs(miss)), sqrt(avg(miss * miss)), 100 * avg(abs(miss / nullif(actual, 0)))] AS naive
    FROM (
        SELECT *, actual - training_mean AS miss
        FROM (${forecast_pairs}) JOIN (${training_figures}) USING (agency_name, indicator_name, origin_month)
    )
    GROUP BY agency_name, indicator_name, model_name, origin_month, highest
),
chosen AS (SELECT *, list_max(raw) > 1e10 AS was_rescored, if(was_rescored, naive, raw) AS used FROM scored)
SELECT agency_name, indicator_name, model_name, origin_month, n, raw[1] AS raw_mae, raw[2] AS raw_rmse,
    raw[3] AS raw_mape,
    least(used[1], 10 * highest) AS mae, least(used[2], 20 * highest) AS rmse,
    if(used[3] > 1000, 1000, used[3]) AS mape,
    was_rescored, mae < used[1] OR rmse < used[2] OR coalesce(mape < used[3], false) AS was_capped
FROM chosen
