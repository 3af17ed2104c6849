"""Reports on earlier backtests, per-series fits and hyperparameter searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.numeric import finite_or_null, safe_log1p
from monthwise.functions.text import null_if_empty
from monthwise.operators import comparison, shapes, significance, tuning
from monthwise.operators.comparison import KPI_KEYS, MODEL_KEYS
from monthwise.schemas import (
    EVAL_RESULTS_SCHEMA,
    FORECAST_POINTS_SCHEMA,
    METRIC_DOCUMENTS_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    SEARCH_TRIALS_SCHEMA,
    SERIES_KEY,
    SERIES_FITS_SCHEMA,
)
from monthwise.session import new_run_path
from monthwise.sources import metric_documents
from monthwise.sources.csv_files import read_results_csv, write_csv
from monthwise.sources.storage import next_version_path
from monthwise.sources.tables import read_results


def evaluation_final_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    results_path: str | None = None,
) -> DataFrame:
    """Summarise a backtest log in one row: its scope, the best model and the best model family.

    ``results_path`` overrides the default log and may be Parquet or CSV. Writes ``report`` and ``ranking``.
    """
    output = output or new_run_path(spark, "final-report")
    results = read_results(spark, results_path or f"{data_dir}/eval_results.parquet")
    ranking_path = next_version_path(spark, f"{output}/ranking")
    report_path = next_version_path(spark, f"{output}/report")
    comparison.model_ranking(results).write.parquet(ranking_path)
    comparison.final_report(results, spark.read.parquet(ranking_path)).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)


def export_filtered_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_types: Sequence[str] | None = ("ML", "TS"),
    model_names: Sequence[str] | None = ("forest", "boosting", "sarima"),
    kpi_names: Sequence[str] | None = None,
    mape_below: float | None = 200.0,
) -> DataFrame:
    """Export the backtest log as ``full.csv`` and ``filtered.csv``, then read back and return the latter."""
    output = output or new_run_path(spark, "export")
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    write_csv(results, f"{output}/full.csv")
    cleaned_cols = {name: finite_or_null(name) for name in ("mae", "rmse")} | {
        name: null_if_empty(name) for name in (*KPI_KEYS, *MODEL_KEYS)
    }
    filtered = comparison.filter_results(
        results, model_types, model_names, kpi_names, mape_below
    )
    return read_results_csv(
        spark, write_csv(filtered.withColumns(cleaned_cols), f"{output}/filtered.csv")
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise and rank each model's backtest errors, with a 95% confidence interval for each mean."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return comparison.model_summary(results)


def model_error_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each model's backtest errors, to show their spread and outliers."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return shapes.box_stats(
        comparison.unpivot_error_metrics(results), [*MODEL_KEYS, "metric"]
    )


def model_error_density(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Estimate the density of each model's log-transformed backtest MAE."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return shapes.density(
        results.withColumn("value", safe_log1p("mae")), ["model_name"], points
    )


def percentage_error_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30, mape_below: float = 200.0
) -> DataFrame:
    """Bin each model's MAPE values below ``mape_below``, excluding outliers that would flatten the histogram."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    filtered = comparison.filter_results(results, mape_below=mape_below)
    return shapes.histogram(
        filtered.withColumnRenamed("mape", "value"), ["model_name"], bins
    )


def metric_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break backtest errors down per KPI and model, and per split and model."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return comparison.metric_breakdown(results)


def champion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' best model, with its margin over the runner-up and its latest forecast."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return comparison.champion_models(results, points)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered and backtested models in one table."""
    registry = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return comparison.leaderboard(comparison.combine_results(registry, results))


def gain_over_baseline_model(
    spark: SparkSession, data_dir: str, baseline: str = "linear"
) -> DataFrame:
    """Compute each model's reduction in mean backtest error relative to a baseline model."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return comparison.relative_performance(results, baseline)


def check_claimed_errors(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 20.0
) -> DataFrame:
    """Validate each registered model's reported error against its backtest results."""
    registry = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return comparison.validate_reported_errors(registry, results, tolerance_pct)


def paired_model_t_test(
    spark: SparkSession, data_dir: str, model_name: str = "forest"
) -> DataFrame:
    """Test whether one model's error differs from each other cross-series model's on the same runs."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    pairs = comparison.pair_runs(results, model_name)
    return significance.paired_t_test(pairs, ["other_model"], "mae", "other_mae")


def paired_model_signed_rank_test(
    spark: SparkSession, data_dir: str, model_name: str = "forest"
) -> DataFrame:
    """Compare one model with each other cross-series model by signed ranks, so large-valued series cannot dominate."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    pairs = comparison.pair_runs(results, model_name)
    return significance.signed_rank_test(pairs, ["other_model"], "mae", "other_mae")


def family_comparison_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean errors of cross-series and per-series models."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return significance.two_sample_t_test(results, "mae", "model_type", "ML", "TS")


def family_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of cross-series and per-series models with a Mann-Whitney U test."""
    results = spark.read.schema(EVAL_RESULTS_SCHEMA).parquet(
        f"{data_dir}/eval_results.parquet"
    )
    return significance.rank_sum_test(results, "mae", "model_type", "ML", "TS")


def logged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid metric documents into one row per run, stage, model and metric."""
    documents = spark.read.schema(METRIC_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/metric_documents.parquet"
    )
    return metric_documents.flatten_metrics(metric_documents.parse_documents(documents))


def tuning_impact_from_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the gain from tuning per run and model; write malformed documents to ``unreadable``."""
    documents = spark.read.schema(METRIC_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/metric_documents.parquet"
    )
    parsed = metric_documents.parse_documents(documents)
    output = output or new_run_path(spark, "tuning")
    metric_documents.get_malformed_documents(parsed).write.parquet(
        next_version_path(spark, f"{output}/unreadable")
    )
    return tuning.tuning_impact(metric_documents.flatten_metrics(parsed))


def series_tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether tuning improved each per-series model family."""
    fits = spark.read.schema(SERIES_FITS_SCHEMA).parquet(
        f"{data_dir}/series_fits.parquet"
    )
    return tuning.series_tuning_gain(tuning.latest_fits(fits))


def series_family_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better per-series model family for every series fitted by both."""
    fits = spark.read.schema(SERIES_FITS_SCHEMA).parquet(
        f"{data_dir}/series_fits.parquet"
    )
    common = tuning.common_series(tuning.latest_fits(fits))
    return common.select(
        *SERIES_KEY, "stage", "trend_season_mae", "sarima_mae", "winner"
    )


def family_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two per-series model families on the series fitted by both."""
    fits = spark.read.schema(SERIES_FITS_SCHEMA).parquet(
        f"{data_dir}/series_fits.parquet"
    )
    return tuning.family_head_to_head(tuning.latest_fits(fits))


def parameter_sensitivity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report how each search's error depends on each hyperparameter, and write its ``best_trials``."""
    trials = spark.read.schema(SEARCH_TRIALS_SCHEMA).parquet(
        f"{data_dir}/search_trials.parquet"
    )
    finished = tuning.finished_trials(trials)
    output = output or new_run_path(spark, "sensitivity")
    tuning.best_trials(finished).write.parquet(
        next_version_path(spark, f"{output}/best_trials")
    )
    return tuning.parameter_sensitivity(finished)
