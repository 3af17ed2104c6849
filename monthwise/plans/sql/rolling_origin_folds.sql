SELECT *, n_train >= 12 AND n_test >= 1 AS usable
FROM (
    SELECT agency_name, indicator_name, split_id, train_start, train_end, test_start, test_end,
        count(*) FILTER (yyyy_mm <= train_end) AS n_train, count(*) FILTER (yyyy_mm >= test_start) AS n_test
    FROM (${observed}) JOIN (${rolling_origins}) ON yyyy_mm <= test_end
    GROUP BY ALL
)
