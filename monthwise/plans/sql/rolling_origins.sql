-- The backtest splits.
WITH calendar AS (SELECT list(DISTINCT yyyy_mm ORDER BY yyyy_mm) AS months FROM (${observed})),
numbered AS (SELECT months, unnest(range(1, len(months) - 41)) AS i FROM calendar WHERE len(months) >= 48)
SELECT i::INT AS split_id, months[1] AS train_start, months[35 + i] AS train_end,
    months[36 + i] AS test_start, months[41 + i] AS test_end
FROM numbered
