WITH series AS (
    SELECT DISTINCT agency_name, indicator_name
    FROM kpi_reports WHERE agency_name IS NOT NULL AND indicator_name IS NOT NULL
)
SELECT *, 'ML' AS model_type,
    unnest((SELECT list(model_name) FROM model_registry WHERE artifact_bytes > 0 AND len(feature_cols) > 0))
        AS model_name
FROM series
UNION
SELECT agency_name, indicator_name, 'TS', model_name
FROM series JOIN series_fits USING (agency_name, indicator_name)
WHERE stage = 'Tuned'
