-- The last fit with a finite error per series, model and stage.
SELECT * FROM series_fits
WHERE isfinite(test_mae)
QUALIFY fit_id = max(fit_id) OVER (PARTITION BY agency_name, indicator_name, model_name, stage)
