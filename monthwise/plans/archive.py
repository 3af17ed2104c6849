"""Post-processing, prediction intervals, analysis and scoring for archived forecasts."""

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.numeric import is_finite
from monthwise.operators import accuracy, guards, intervals, outlook
from monthwise.operators.history import build_history
from monthwise.schemas import (
    INTERVAL_COLS,
    FORECAST_KEY,
    FORECAST_POINTS_SCHEMA,
    KPI_REPORTS_SCHEMA,
    SERIES_KEY,
)


def guard_unstable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every point of a numerically unstable forecast with the recent level, and floor all forecasts at zero."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return guards.guard_unstable(points, build_history(reports)).select(
        "point_id", "is_unstable", "prediction"
    )


def clip_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip percentage forecasts to 0-100, widening narrow intervals, and floor all other forecasts at zero."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    clipped = guards.clip_to_range(
        guards.flag_percentages(points, build_history(reports))
    )
    return guards.widen_percentage_bands(clipped, FORECAST_KEY).select(
        "point_id", "is_percentage", "prediction", *INTERVAL_COLS
    )


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, draws: int | None = intervals.DRAWS
) -> DataFrame:
    """Compute 80% prediction intervals by bootstrapping each series' forecast residuals.

    With ``draws=None``, use the exact percentiles of the residuals instead.
    """
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    predictions = points.filter(is_finite("prediction")).select(
        "point_id", *SERIES_KEY, "prediction"
    )
    residuals = accuracy.join_with_actuals(points, build_history(reports))
    with_intervals = intervals.with_offset_band(
        intervals.bootstrap_offsets(predictions, residuals, ["point_id"], draws=draws)
    )
    return with_intervals.select(
        "point_id", "kept", "prediction", "low_offset", "high_offset", *INTERVAL_COLS
    )


def fallback_intervals(
    spark: SparkSession,
    data_dir: str,
    rules: intervals.MarginRules = intervals.MarginRules(),
) -> DataFrame:
    """Add a rule-based interval to every prediction that has none."""
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    with_intervals = intervals.fallback_intervals(points, rules)
    return with_intervals.select(
        "point_id", "margin_rule", "prediction", "margin", *INTERVAL_COLS
    )


def classify_forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each forecast as increasing, decreasing or stable."""
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return outlook.classify_trend(points)


def consensus_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' latest stable forecasts into one consensus value per series and month."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return outlook.consensus(points, build_history(reports))


def forecast_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction with its month's target; a positive gap is better than target."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    gaps = outlook.gaps_to_target(points, reports)
    return gaps.select(
        "point_id", "prediction", "monthly_target", "desired_change", "gap"
    )


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each series' actuals, targets and latest forecasts into one timeline."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return outlook.history_with_forecast(reports, points)


def compare_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agencies on each shared KPI: average, latest value, next forecast and the implied change."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    return outlook.compare_agencies(reports, points)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecasts against the latest actuals, per series and model."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    pairs = accuracy.join_with_actuals(points, build_history(reports))
    return accuracy.forecast_accuracy(pairs, [*SERIES_KEY, "model_name"])


def capped_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast with raw and capped errors, so that diverged fits do not dominate comparisons."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    pairs = accuracy.join_with_actuals(points, build_history(reports))
    return guards.capped_metrics(pairs, build_history(reports))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's error and interval coverage by forecast horizon in months."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    pairs = accuracy.join_with_actuals(points, build_history(reports))
    return accuracy.accuracy_by_horizon(pairs)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise forecast residuals, flag outliers and compute normal Q-Q plot coordinates."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    points = spark.read.schema(FORECAST_POINTS_SCHEMA).parquet(
        f"{data_dir}/forecast_points.parquet"
    )
    pairs = accuracy.join_with_actuals(points, build_history(reports))
    return accuracy.residual_diagnostics(pairs)
