"""Model registry jobs: status checks, batch scoring and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthwise.operators import scoring
from monthwise.operators.features import examples
from monthwise.operators.history import build_history
from monthwise.operators.splits import split_by_quantile
from monthwise.schemas import (
    KPI_REPORTS_SCHEMA,
    MODEL_REGISTRY_SCHEMA,
    SCENARIO_REQUESTS_SCHEMA,
    SERIES_FITS_SCHEMA,
)
from monthwise.session import materialize, new_run_path
from monthwise.sources import registry
from monthwise.sources.csv_files import write_csv
from monthwise.sources.storage import next_version_path


def model_registry_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the registry entries, validate them after reading back, and flag each model's served version."""
    registry_path = f"{output or new_run_path(spark, 'registry')}/registry"
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    return registry.registry_status(
        registry.upsert_entries(saved_models, registry_path)
    )


def available_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forecasting models available for each series."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    fits = spark.read.schema(SERIES_FITS_SCHEMA).parquet(
        f"{data_dir}/series_fits.parquet"
    )
    return registry.available_models(reports, saved_models, fits)


def parameter_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hyperparameters of each model's latest baseline and tuned versions."""
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    return registry.parameter_diff(saved_models)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full panel with the latest valid linear model."""
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    model = scoring.get_latest_linear_model(
        saved_models, scoring.is_valid_linear_model()
    )
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    predictions = scoring.score_examples(examples(build_history(reports)), model)
    return predictions.select(
        "report_id", "model_id", "actual", "prediction", "residual"
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate every saved linear model on the most recent 20% of the panel.

    Writes the metrics to ``report.csv`` and the models skipped for too many missing features to ``passed_over``.
    """
    output = output or new_run_path(spark, "evaluation")
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    aligned_models = scoring.align_linear_models(saved_models)
    skipped_models = aligned_models.filter(~col("is_usable")).select(
        "model_id", "model_name", "missing_features"
    )
    skipped_models.write.parquet(next_version_path(spark, f"{output}/passed_over"))

    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    split_df = split_by_quantile(examples(build_history(reports)), "side")
    metrics = materialize(
        scoring.evaluate_linear_models(
            split_df.filter(col("side") == "test"), aligned_models
        )
    )
    report = metrics.select(
        "model_id",
        "model_name",
        "n",
        "mse",
        "rmse",
        "mae",
        "r2",
        "mape",
        "residual_std",
    )
    write_csv(report, f"{output}/report.csv")
    return report


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if requests with the requested model or a safe fallback, and add a confidence label."""
    requests = spark.read.schema(SCENARIO_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/scenario_requests.parquet"
    )
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    return scoring.score_scenarios(requests, saved_models)
