SELECT stage, count(*) AS common_series,
    count(*) FILTER (t.test_mae < s.test_mae) AS trend_season_wins,
    count(*) FILTER (t.test_mae >= s.test_mae) AS sarima_wins,
    avg(t.test_mae) AS trend_season_mae, avg(s.test_mae) AS sarima_mae,
    avg(t.test_rmse) FILTER (isfinite(t.test_rmse)) AS trend_season_rmse,
    avg(s.test_rmse) FILTER (isfinite(s.test_rmse)) AS sarima_rmse,
    avg(t.test_mape) FILTER (isfinite(t.test_mape)) AS trend_season_mape,
    avg(s.test_mape) FILTER (isfinite(s.test_mape)) AS sarima_mape
FROM (${latest_fits}) t JOIN (${latest_fits}) s USING (agency_name, indicator_name, stage)
WHERE t.model_name = 'trend_season' AND s.model_name = 'sarima'
GROUP BY stage
