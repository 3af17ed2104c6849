WITH settings AS (
    SELECT search_id, -mean_test_score AS mae, substr(param, 7) AS param_name, param_value
    FROM (SELECT search_id, mean_test_score, COLUMNS('param_.*')::DOUBLE FROM search_trials)
    UNPIVOT (param_value FOR param IN (COLUMNS('param_.*')))
    WHERE isfinite(mean_test_score) AND isfinite(param_value)
)
SELECT search_id, param_name, param_value, count(*) AS trials, avg(mae) AS mean_mae, stddev_samp(mae) AS std_mae,
    row_number() OVER (parameter ORDER BY printf('%.11e', mean_mae)::DOUBLE, param_value)::INT AS value_rank,
    max(mean_mae) OVER parameter - min(mean_mae) OVER parameter AS impact
FROM settings
GROUP BY search_id, param_name, param_value
WINDOW parameter AS (PARTITION BY search_id, param_name)
