WITH newest AS (
    SELECT model_name, stage, params FROM model_registry
    WHERE stage IN ('Baseline', 'Tuned')
    QUALIFY model_id = max(model_id) OVER (PARTITION BY model_name, stage)
        AND count(DISTINCT stage) OVER (PARTITION BY model_name) = 2
),
entries AS (SELECT model_name, stage, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM newest)
SELECT model_name, entry.param AS param,
    first(entry.setting ORDER BY place) FILTER (stage = 'Baseline') AS baseline_setting,
    first(entry.setting ORDER BY place) FILTER (stage = 'Tuned') AS tuned_setting,
    baseline_setting IS DISTINCT FROM tuned_setting AS differs
FROM entries
WHERE entry.param IS NOT NULL
GROUP BY model_name, entry.param
