"""Evaluate forecast accuracy against actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from monthwise.functions.distributions import normal_quantile
from monthwise.functions.metrics import mae, mape, percentage_error, regression_metrics
from monthwise.functions.numeric import stddev, is_finite
from monthwise.operators.intervals import OUTLIER_DEVIATIONS
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import with_row_numbers
from monthwise.operators.quantiles import exact_quantiles
from monthwise.schemas import SERIES_KEY, SERIES_MONTH_KEY
from monthwise.session import materialize


def join_with_actuals(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Inner-join finite predictions to their ``actual`` by series and month, and add the ``residual``."""
    joined_df = skew_aware_join(
        forecasts.filter(is_finite("prediction")),
        history.select(*SERIES_MONTH_KEY, "actual"),
        SERIES_MONTH_KEY,
    )
    return joined_df.withColumn("residual", col("actual") - col("prediction"))


def forecast_accuracy(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute regression metrics per group, including MAPE under three strategies for handling zero actuals."""
    mape_exprs = [
        mape(zeros=strategy).alias(f"mape_{strategy}")
        for strategy in ("skip", "unit", "floor")
    ]
    return df.groupBy(*keys).agg(*regression_metrics(), *mape_exprs)


def accuracy_by_horizon(df: DataFrame) -> DataFrame:
    """Compute MAE, median absolute percentage error and prediction interval coverage per model and step."""
    keys = ["model_name", "step"]
    has_interval = is_finite("lower_bound") & is_finite("upper_bound")
    is_covered = when(
        has_interval, col("actual").between(col("lower_bound"), col("upper_bound"))
    )
    df = materialize(
        df.select(
            *keys, "actual", "prediction", is_covered.cast("double").alias("covered")
        )
    )
    means = df.groupBy(*keys).agg(
        count("*").alias("n"),
        mae().alias("mae"),
        count("covered").alias("banded"),
        avg("covered").alias("coverage"),
    )
    medians = exact_quantiles(df, keys, percentage_error(), {"median_ape": 0.5})
    return means.join(medians, keys, "left").select(
        *keys, "n", "mae", "median_ape", "banded", "coverage"
    )


def residual_diagnostics(df: DataFrame, min_points: int = 3) -> DataFrame:
    """Compute standardized residuals and normal Q-Q plot points per series and model."""
    keys = [*SERIES_KEY, "model_name"]
    residuals = materialize(df.select(*keys, "point_id", "residual"))
    group_stats = residuals.groupBy(*keys).agg(
        count("*").alias("n"), stddev("residual").alias("spread")
    )
    ranked_df = with_row_numbers(
        residuals, keys, ["residual", "point_id"], "residual_rank"
    )
    n, rank = col("n"), col("residual_rank")
    # Filliben's (1975) estimate of the median of each uniform order statistic.
    plotting_position = (
        when(rank == n, F.pow(0.5, 1 / n))
        .when(rank == 1, 1 - F.pow(0.5, 1 / n))
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    qq_points = materialize(
        skew_aware_join(ranked_df, group_stats.filter(n >= min_points), keys)
        .withColumn("position", plotting_position)
        .withColumn("normal_quantile", normal_quantile("position"))
    )
    qq_lines = qq_points.groupBy(*keys).agg(
        regr_intercept("residual", "normal_quantile").alias("intercept"),
        regr_slope("residual", "normal_quantile").alias("slope"),
    )
    standardized = try_divide("residual", "spread")
    return skew_aware_join(qq_points, qq_lines, keys).select(
        "point_id",
        "residual",
        standardized.alias("standardized"),
        coalesce(F.abs(standardized) > OUTLIER_DEVIATIONS, lit(False)).alias(
            "is_outlier"
        ),
        rank,
        "normal_quantile",
        (col("intercept") + col("slope") * col("normal_quantile")).alias("fitted"),
    )
