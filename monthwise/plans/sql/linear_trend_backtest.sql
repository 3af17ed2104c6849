WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY agency_name, indicator_name ORDER BY yyyy_mm) AS place FROM (${history})
),
lines AS (
    SELECT agency_name, indicator_name, split_id, test_start, test_end, count(*) AS n_train,
        regr_slope(actual, place) AS slope, regr_intercept(actual, place) AS intercept
    FROM placed JOIN (${rolling_origins}) ON yyyy_mm <= train_end
    GROUP BY ALL
),
errors AS (
    SELECT *, abs(actual - greatest(0, intercept + slope * place)) AS e
    FROM lines JOIN placed USING (agency_name, indicator_name)
    WHERE n_train >= 12 AND yyyy_mm BETWEEN test_start AND test_end
)
SELECT agency_name, indicator_name, split_id, n_train, count(*) AS n_test,
    avg(e) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(e / greatest(abs(actual), 1e-8)) AS mape
FROM errors
GROUP BY agency_name, indicator_name, split_id, n_train
