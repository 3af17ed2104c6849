WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY yyyy_mm, agency_name, indicator_name, report_id) AS place FROM (${observed})
),
counts AS (SELECT count(*) AS n, unnest([3, 5, 10]) AS folds FROM numbered),
blocks AS (SELECT n, folds, n // (folds + 1) AS n_test, unnest(range(1, folds + 1))::INT AS fold_no FROM counts),
bounds AS (SELECT *, n - (folds + 1 - fold_no) * n_test AS n_train FROM blocks WHERE n_test > 0)
SELECT folds, fold_no, n_train, n_test,
    max(yyyy_mm) FILTER (place <= n_train) AS train_end,
    min(yyyy_mm) FILTER (place > n_train) AS test_start,
    max(yyyy_mm) AS test_end,
    max(report_id) FILTER (place = n_train + 1) AS first_test_report_id,
    avg(monthly_actual) FILTER (place <= n_train) AS train_mean,
    avg(monthly_actual) FILTER (place > n_train) AS test_mean
FROM bounds JOIN numbered ON place <= n_train + n_test
GROUP BY folds, fold_no, n_train, n_test
