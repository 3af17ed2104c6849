WITH entries AS (
    SELECT 'holdout' AS source_name, if(contains(model_name, 'stack'), 'Ensemble', 'ML') AS family, model_name,
        arg_max(test_mae, model_id) AS mae
    FROM model_registry WHERE isfinite(test_mae) GROUP BY model_name
    UNION ALL
    SELECT 'backtest', model_type, model_name, avg(mae)
    FROM eval_results WHERE isfinite(mae) GROUP BY model_type, model_name
),
ranked AS (SELECT *, row_number() OVER (ORDER BY mae, source_name, family, model_name)::INT AS mae_rank FROM entries)
SELECT *,
    100 * (1 - mae / nullif(lead(mae) OVER (ORDER BY mae_rank), 0)) AS lead_pct,
    100 * (1 - mae / nullif(max(mae) OVER (), 0)) AS gain_over_worst_pct,
    max(mae) OVER () / nullif(mae, 0) AS times_better,
    mae / nullif(min(mae) OVER (), 0) AS ratio_to_best,
    mae - min(mae) OVER () AS gap_to_best,
    mae_rank = min(mae_rank) OVER (PARTITION BY family) AS best_in_family,
    mae_rank = min(mae_rank) OVER (PARTITION BY source_name) AS best_in_source
FROM ranked
