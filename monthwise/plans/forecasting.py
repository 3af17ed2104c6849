"""Forecasts that require no training run, using a linear trend or a registered linear model."""

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.rules import horizon_class
from monthwise.operators import forecasting, scoring
from monthwise.operators.history import (
    MAX_HORIZON,
    MONTHS_PER_YEAR,
    build_history,
    series_summary,
)
from monthwise.operators.splits import RollingOrigins
from monthwise.schemas import KPI_REPORTS_SCHEMA, MODEL_REGISTRY_SCHEMA, SERIES_KEY


def linear_trend_forecast(
    spark: SparkSession, data_dir: str, horizon: int = MAX_HORIZON
) -> DataFrame:
    """Extrapolate each series' least-squares trend beyond its last observation."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    summary = series_summary(build_history(reports))
    return forecasting.trend_forecast(summary, horizon).select(
        *SERIES_KEY,
        "step",
        "yyyy_mm",
        "prediction",
        horizon_class().alias("horizon_class"),
    )


def linear_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear trend at every rolling origin, as a baseline for other models."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    observations = build_history(reports)
    return forecasting.trend_backtest(observations, RollingOrigins.of(observations))


def recursive_linear_forecast(
    spark: SparkSession, data_dir: str, horizon: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Forecast with the latest linear model, feeding each drift-adjusted, clipped prediction back as history."""
    saved_models = spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    model = scoring.get_latest_linear_model(saved_models, scoring.has_coefficients())
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    summary = series_summary(build_history(reports))
    if model is None:
        forecast = forecasting.trend_forecast(summary, horizon).limit(0)
    else:
        forecast = forecasting.recursive_forecast(
            summary, model.predict, horizon, forecasting.DRIFT_WEIGHT
        )
    return forecast.select(*SERIES_KEY, "step", "yyyy_mm", "prediction")
