SELECT report_id, model_id, actual, prediction, actual - prediction AS residual
FROM (${linear_scores})
WHERE model_name = 'linear'
QUALIFY model_id = max(model_id) OVER ()
