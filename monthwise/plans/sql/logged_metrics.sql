WITH documents AS (
    SELECT run_id, try_cast(if(json_valid(metrics_json), metrics_json, NULL)::JSON
        AS MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, DOUBLE)))) AS stages
    FROM metric_documents
),
stages AS (SELECT run_id, unnest(map_keys(stages)) AS stage, unnest(map_values(stages)) AS models FROM documents),
models AS (
    SELECT run_id, stage, unnest(map_keys(models)) AS model_name, unnest(map_values(models)) AS metrics FROM stages
)
SELECT run_id, stage, model_name, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value FROM models
