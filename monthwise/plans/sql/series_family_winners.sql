SELECT agency_name, indicator_name, stage, t.test_mae AS trend_season_mae, s.test_mae AS sarima_mae,
    if(t.test_mae < s.test_mae, 'trend_season', 'sarima') AS winner
FROM (${latest_fits}) t JOIN (${latest_fits}) s USING (agency_name, indicator_name, stage)
WHERE t.model_name = 'trend_season' AND s.model_name = 'sarima'
