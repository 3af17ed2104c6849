"""Forecast analysis: trends, gaps to target, timelines, model consensus and agency comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    regr_slope,
    row_number,
    struct,
    unix_date,
    when,
)

from monthwise.functions.numeric import clip, stddev, finite_or_null, is_finite, percent
from monthwise.functions.rules import target_gap
from monthwise.operators.cleaning import trim_indicator_names
from monthwise.operators.guards import judge_stability
from monthwise.operators.history import observed
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import latest_per_group, with_row_numbers
from monthwise.schemas import INTERVAL_COLS, FORECAST_KEY, SERIES_KEY, SERIES_MONTH_KEY
from monthwise.session import materialize

BASE_THRESHOLD_PCT = 5
MAX_VOLATILITY_ALLOWANCE_PCT = 10.0


def classify_trend(points_df: DataFrame, min_steps: int = 3) -> DataFrame:
    """Label each forecast's direction and strength against a threshold that grows with its volatility."""
    steps_df = latest_per_group(
        points_df.filter(is_finite("prediction")),
        [*FORECAST_KEY, "step"],
        "point_id",
        ["prediction"],
    )
    forecast_window = Window.partitionBy(*FORECAST_KEY)
    numbered_df = steps_df.withColumns(
        {
            "position": row_number().over(forecast_window.orderBy("step")),
            "n": count("*").over(forecast_window),
        }
    )
    prediction = col("prediction")
    position = col("position")
    n = col("n")
    first_value = min_by(prediction, position)
    last_value = max_by(prediction, position)
    first_half_mean = avg(when(2 * position <= n, prediction))
    second_half_mean = avg(when(2 * position > n, prediction))
    volatility = percent(stddev(prediction), avg(prediction))
    metrics_df = (
        numbered_df.filter(n >= min_steps)
        .groupBy(*FORECAST_KEY, "n")
        .agg(
            percent(regr_slope(prediction, position) * (n - 1), first_value).alias(
                "change_pct"
            ),
            volatility.alias("volatility_pct"),
            (
                BASE_THRESHOLD_PCT
                + clip(volatility / 2, None, MAX_VOLATILITY_ALLOWANCE_PCT)
            ).alias("threshold_pct"),
            percent(last_value - first_value, first_value).alias("endpoint_pct"),
            percent(second_half_mean - first_half_mean, first_half_mean).alias(
                "half_pct"
            ),
        )
    )
    change_pct = col("change_pct")
    threshold_pct = col("threshold_pct")
    labels = {
        "direction": when(change_pct > 0, "Increasing").otherwise("Decreasing"),
        "strength": when(F.abs(change_pct) > 2 * threshold_pct, "Strong").otherwise(
            "Moderate"
        ),
    }
    has_trend = F.abs(change_pct) >= threshold_pct
    return metrics_df.withColumns(
        {
            name: when(has_trend, label).otherwise("Stable")
            for name, label in labels.items()
        }
    )


def gaps_to_target(points_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Inner-join finite predictions to their month's latest finite, non-zero target and add the signed ``gap``."""
    has_target = is_finite("monthly_target") & (col("monthly_target") != 0)
    with_target_df = reports_df.dropna(subset=SERIES_MONTH_KEY).filter(has_target)
    targets_df = latest_per_group(
        with_target_df,
        SERIES_MONTH_KEY,
        "report_id",
        ["monthly_target", "desired_change"],
    )
    return skew_aware_join(
        points_df.filter(is_finite("prediction")), targets_df, SERIES_MONTH_KEY
    ).withColumn("gap", target_gap("prediction", "monthly_target", "desired_change"))


def history_with_forecast(reports_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Union each series' reports with each model's latest forecast, numbering the rows chronologically."""
    reports_df = trim_indicator_names(reports_df.dropna(subset=SERIES_MONTH_KEY))
    points_df = trim_indicator_names(points_df)
    latest_origins_df = points_df.groupBy(*SERIES_KEY, "model_name").agg(
        F.max("origin_month").alias("origin_month")
    )
    reported_origins_df = latest_origins_df.join(
        reports_df.select(*SERIES_KEY).distinct(), SERIES_KEY
    )
    actuals_df = reports_df.select(
        *SERIES_MONTH_KEY,
        lit("actual").alias("kind"),
        col("report_id").alias("id"),
        finite_or_null("monthly_actual").alias("amount"),
        finite_or_null("monthly_target").alias("target"),
    )
    forecasts_df = skew_aware_join(
        points_df, reported_origins_df, FORECAST_KEY, "left_semi"
    ).select(
        *SERIES_MONTH_KEY,
        lit("forecast").alias("kind"),
        col("point_id").alias("id"),
        "model_name",
        finite_or_null("prediction").alias("amount"),
        *[finite_or_null(name).alias(name) for name in INTERVAL_COLS],
    )
    timeline_df = actuals_df.unionByName(
        materialize(forecasts_df), allowMissingColumns=True
    )
    return with_row_numbers(
        timeline_df, SERIES_KEY, ["yyyy_mm", "kind", "id"], "seq"
    ).select(
        *SERIES_KEY,
        "seq",
        "yyyy_mm",
        "kind",
        "model_name",
        "amount",
        "target",
        *INTERVAL_COLS,
    )


def consensus(points_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the mean, range and outermost bounds of the models' latest stable predictions per series and month.

    A forecast with any unstable step is excluded entirely, falling back to an older one from the same model.
    """
    stable_keys_df = (
        judge_stability(points_df, history_df)
        .filter(~col("is_unstable"))
        .select(*FORECAST_KEY)
    )
    latest_point = F.max(
        struct("origin_month", "point_id", "prediction", *INTERVAL_COLS)
    ).alias("member")
    ensemble_df = (
        skew_aware_join(points_df, stable_keys_df, FORECAST_KEY, "left_semi")
        .groupBy(*SERIES_MONTH_KEY, "model_name")
        .agg(latest_point)
    )
    prediction = col("member.prediction")
    consensus_df = ensemble_df.groupBy(*SERIES_MONTH_KEY).agg(
        count("*").alias("models"),
        avg(prediction).alias("consensus"),
        (F.max(prediction) - F.min(prediction)).alias("disagreement"),
        F.min(finite_or_null("member.lower_bound")).alias("lowest_bound"),
        F.max(finite_or_null("member.upper_bound")).alias("highest_bound"),
    )
    with_actuals_df = consensus_df.join(
        history_df.select(*SERIES_MONTH_KEY, "actual"), SERIES_MONTH_KEY, "left"
    )
    return with_actuals_df.withColumn("residual", col("actual") - col("consensus"))


def compare_agencies(
    reports_df: DataFrame, points_df: DataFrame, min_agencies: int = 2
) -> DataFrame:
    """Return each agency's mean, latest value and next forecast for indicators that several agencies report."""
    latest_report = F.max(struct("yyyy_mm", "report_id", "monthly_actual"))
    series_stats_df = materialize(
        trim_indicator_names(observed(reports_df))
        .groupBy(*SERIES_KEY)
        .agg(
            avg("monthly_actual").alias("mean_actual"),
            latest_report["yyyy_mm"].alias("latest_month"),
            latest_report["monthly_actual"].alias("latest_actual"),
        )
    )
    shared_indicators_df = (
        series_stats_df.groupBy("indicator_name")
        .count()
        .filter(col("count") >= min_agencies)
    )
    future_points_df = skew_aware_join(
        trim_indicator_names(points_df.filter(is_finite("prediction"))),
        series_stats_df.select(*SERIES_KEY, "latest_month"),
        SERIES_KEY,
        where=col("yyyy_mm") > col("latest_month"),
    )
    earliest_month_latest_id = struct(-unix_date("yyyy_mm"), "point_id")
    next_forecast_df = future_points_df.groupBy(*SERIES_KEY).agg(
        max_by(
            struct("yyyy_mm", "model_name", "prediction"), earliest_month_latest_id
        ).alias("next")
    )
    latest_actual = col("latest_actual")
    forecast = col("next.prediction")
    change_pct = when(
        forecast.isNotNull(),
        coalesce(percent(forecast - latest_actual, latest_actual), lit(0.0)),
    )
    return (
        skew_aware_join(
            series_stats_df, shared_indicators_df, ["indicator_name"], "left_semi"
        )
        .join(next_forecast_df, SERIES_KEY, "left")
        .select(
            "indicator_name",
            "agency_name",
            "mean_actual",
            "latest_month",
            latest_actual,
            col("next.yyyy_mm").alias("forecast_month"),
            col("next.model_name").alias("model_name"),
            forecast.alias("next_forecast"),
            change_pct.alias("change_pct"),
        )
    )
