SELECT model_id, model_name, test_mae AS claimed_mae, count(mae) AS runs, avg(mae) AS observed_mae,
    100 * abs(observed_mae - test_mae) / test_mae AS difference_pct,
    CASE WHEN runs = 0 THEN 'no results' WHEN difference_pct <= 20 THEN 'validated' ELSE 'not validated' END AS status
FROM model_registry LEFT JOIN (FROM eval_results WHERE isfinite(mae)) USING (model_name)
WHERE isfinite(test_mae) AND test_mae > 0
GROUP BY model_id, model_name, test_mae
