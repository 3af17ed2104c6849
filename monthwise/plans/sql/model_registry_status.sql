SELECT model_id, model_name,
    CASE
        WHEN artifact_bytes IS NULL THEN 'Missing'
        WHEN artifact_bytes <= 0 OR coalesce(len(feature_cols), 0) = 0 THEN 'Failed'
        ELSE 'Loaded'
    END AS status,
    coalesce(len(feature_cols), 0)::INT AS num_features,
    status = 'Loaded' AND model_id = max(model_id) OVER (PARTITION BY model_name, status) AS is_served
FROM model_registry
