WITH RECURSIVE starts AS (
    SELECT agency_name, indicator_name, latest_month, recent_mean, recent_slope,
        avg(actual) AS mean_actual,
        greatest(0, avg(actual) - 2 * stddev_samp(actual)) AS lo,
        avg(actual) + 2 * stddev_samp(actual) AS hi,
        list(actual ORDER BY yyyy_mm DESC) AS back
    FROM (${history}) JOIN (${series_recent_state}) USING (agency_name, indicator_name)
    WHERE observations >= 12
    GROUP BY agency_name, indicator_name, latest_month, recent_mean, recent_slope
),
model AS (
    SELECT intercept, list_zip(feature_cols, coefficients) AS terms FROM model_registry
    WHERE model_name = 'linear' AND intercept IS NOT NULL AND coefficients IS NOT NULL
    ORDER BY model_id DESC LIMIT 1
),
paths AS (
    SELECT agency_name, indicator_name, 0 AS step, back, (SELECT model FROM model) AS model FROM starts
    UNION ALL
    SELECT agency_name, indicator_name, step + 1,
        [greatest(lo, least(hi, if(replaced < 0 AND lo = 0, greatest(mean_actual / 2, 0.1), replaced)))] || back, model
    FROM (
        SELECT *, latest_month + to_months(step + 1) AS due,
            model.intercept + 0.7 * recent_slope * (step + 1) + coalesce(list_sum([
                term[2] * CASE term[1]
                    WHEN 'm_act_lag1' THEN back[1] WHEN 'm_act_lag3' THEN back[3] WHEN 'm_act_lag12' THEN back[12]
                    WHEN 'm_act_roll3' THEN list_avg(back[1:3]) WHEN 'm_act_roll6' THEN list_avg(back[1:6])
                    WHEN 'm_act_roll12' THEN list_avg(back[1:12])
                    WHEN 'year' THEN year(due) WHEN 'month' THEN month(due) WHEN 'quarter' THEN quarter(due)
                END
                FOR term IN model.terms
            ]), 0) AS raw,
            if(raw BETWEEN lo AND hi, raw, recent_mean) AS replaced
        FROM paths JOIN (SELECT * EXCLUDE (back) FROM starts) USING (agency_name, indicator_name)
        WHERE step < 12 AND model.intercept IS NOT NULL
    )
)
SELECT agency_name, indicator_name, step, (latest_month + to_months(step))::DATE AS yyyy_mm, paths.back[1] AS prediction
FROM paths JOIN starts USING (agency_name, indicator_name)
WHERE step > 0
