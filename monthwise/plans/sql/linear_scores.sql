-- Every example's prediction by every sound linear model, with the share of the model's features that exist.
WITH terms AS (
    SELECT model_id, model_name, intercept, unnest(feature_cols) AS feature, unnest(coefficients) AS coefficient
    FROM model_registry
    WHERE isfinite(intercept) AND len(feature_cols) = len(coefficients)
        AND len([c FOR c IN coefficients IF isfinite(c)]) = len(coefficients)
),
products AS (
    SELECT *, CASE feature
        WHEN 'm_act_lag1' THEN m_act_lag1 WHEN 'm_act_lag3' THEN m_act_lag3 WHEN 'm_act_lag12' THEN m_act_lag12
        WHEN 'm_act_roll3' THEN m_act_roll3 WHEN 'm_act_roll6' THEN m_act_roll6 WHEN 'm_act_roll12' THEN m_act_roll12
        WHEN 'year' THEN year WHEN 'month' THEN month WHEN 'quarter' THEN quarter
    END AS x
    FROM (SELECT *, unnest((SELECT list(terms) FROM terms), recursive := true) FROM (${examples}))
)
SELECT report_id, yyyy_mm, model_id, model_name, actual,
    intercept + sum(coefficient * coalesce(x, 0)) AS prediction, count(x) / count(*) AS known_share
FROM products
GROUP BY report_id, yyyy_mm, model_id, model_name, actual, intercept
