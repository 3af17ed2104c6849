SELECT nullif(agency_name, '') AS agency_name, nullif(kpi_name, '') AS kpi_name, model_type, model_name, split_id,
    if(isfinite(mae), mae, NULL) AS mae, if(isfinite(rmse), rmse, NULL) AS rmse, mape, n_train, n_test
FROM eval_results
WHERE model_type IN ('ML', 'TS') AND model_name IN ('forest', 'boosting', 'sarima') AND isfinite(mape) AND mape < 200
