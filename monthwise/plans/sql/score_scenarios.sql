WITH requests AS (SELECT DISTINCT request_id, model_id, coalesce(inputs, []) AS inputs FROM scenario_requests),
usable AS (
    SELECT * FROM model_registry WHERE artifact_bytes > 0 AND intercept IS NOT NULL AND coefficients IS NOT NULL
),
operands AS (
    SELECT *, intercept IS NOT NULL AS has_model,
        CASE WHEN has_model THEN [intercept] || coefficients || inputs WHEN len(inputs) >= 3 THEN inputs[1:3]
            ELSE [] END AS needed
    FROM requests LEFT JOIN usable USING (model_id)
),
judged AS (
    SELECT *, CASE
        WHEN len([x FOR x IN needed IF isfinite(x)]) < len(needed)
            OR len(coefficients) <> len(inputs) THEN 'Emergency Fallback'
        WHEN has_model THEN 'Success'
        ELSE 'Statistical Fallback'
    END AS status
    FROM operands
)
SELECT request_id,
    CASE status
        WHEN 'Success' THEN intercept + coalesce(list_sum([pair[1] * pair[2]
            FOR pair IN list_zip(coefficients, inputs)]), 0)
        WHEN 'Statistical Fallback' THEN coalesce(list_avg(needed), 85)
        ELSE 85
    END AS prediction,
    CASE status WHEN 'Success' THEN if(isfinite(test_mae), test_mae, NULL) WHEN 'Statistical Fallback' THEN 50000
        ELSE 100000 END AS expected_mae,
    status,
    CASE WHEN expected_mae < 20000 THEN 'High' WHEN expected_mae < 50000 THEN 'Medium' ELSE 'Low' END AS confidence
FROM judged
