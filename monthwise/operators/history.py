"""Build per-series histories from reports.

A history is deduplicated to one row per series and month. Series size is therefore bounded by the number
of months rather than reports, so per-series windows and arrays are safe to use downstream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    months_between,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from monthwise.functions.numeric import stddev, is_finite
from monthwise.operators.ordering import latest_per_group
from monthwise.schemas import SERIES_KEY, SERIES_MONTH_KEY

RECENT_OBSERVATIONS = 6
MONTHS_PER_YEAR = 12
MIN_VIABLE_OBSERVATIONS = 24
MAX_HORIZON = 60


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy(*SERIES_KEY).orderBy("yyyy_mm")


def expanding_series_window() -> WindowSpec:
    """Return a window from the start of each series to the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def observed(reports: DataFrame) -> DataFrame:
    """Filter to reports with a non-null series key and month and a finite actual. Duplicates are kept."""
    has_series_key = col("agency_name").isNotNull() & col("indicator_name").isNotNull()
    return reports.filter(
        has_series_key & col("yyyy_mm").isNotNull() & is_finite("monthly_actual")
    )


def build_history(
    reports: DataFrame, extra_cols: Sequence[str] = (), version_col: str = "report_id"
) -> DataFrame:
    """Return the latest finite ``actual`` per series and month, with ``extra_cols`` from the same report."""
    latest_df = latest_per_group(
        observed(reports),
        SERIES_MONTH_KEY,
        version_col,
        ["monthly_actual", *extra_cols],
    )
    return latest_df.withColumnRenamed("monthly_actual", "actual")


def regularize_monthly(reports: DataFrame) -> DataFrame:
    """Resample each series to one row per month across its date range, forward-filling actuals.

    Gap rows are exploded from the preceding reported month, which avoids a join to a calendar table.
    """
    valid_report_id = when(is_finite("monthly_actual"), col("report_id"))
    monthly_df = (
        reports.dropna(subset=SERIES_MONTH_KEY)
        .groupBy(*SERIES_MONTH_KEY)
        .agg(
            count("*").alias("reports"),
            max_by("monthly_actual", valid_report_id).alias("monthly_actual"),
        )
    )
    months_to_next = months_between(
        lead("yyyy_mm").over(series_window()), "yyyy_mm"
    ).cast("int")
    filled_df = forward_fill(
        monthly_df, {"filled_actual": "monthly_actual"}
    ).withColumn("gap", greatest(months_to_next - 1, lit(0)))
    is_gap = col("offset") > 0
    return filled_df.withColumn("offset", explode(sequence(lit(0), "gap"))).select(
        *SERIES_KEY,
        add_months("yyyy_mm", "offset").alias("yyyy_mm"),
        when(is_gap, 0).otherwise(col("reports")).alias("reports"),
        is_gap.alias("is_gap"),
        when(~is_gap, col("monthly_actual")).alias("monthly_actual"),
        "filled_actual",
    )


def forward_fill(
    monthly_df: DataFrame, columns: dict[str, str], default: float = 0.0
) -> DataFrame:
    """Forward-fill ``columns`` (output name to source name) per series, using ``default`` for leading nulls."""
    return monthly_df.withColumns(
        {
            name: coalesce(
                last(source_col, ignorenulls=True).over(expanding_series_window()),
                lit(default),
            )
            for name, source_col in columns.items()
        }
    )


def series_summary(history: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Summarize each series in one row: level, dispersion, linear trend, recent statistics and last twelve values.

    ``age`` is the row offset from the latest observation, so ``trend_level`` is the fitted trend value at
    that observation. ``last_year`` is ordered newest first, and ``extra_cols`` come from the latest
    observation. Spark prunes any aggregates the caller does not use.
    """
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("yyyy_mm"))
    actual, age = col("actual"), col("age")
    indexed_df = history.withColumns(
        {
            "age": row_number().over(desc_window) - 1,
            "change": actual - lead(actual).over(desc_window),
        }
    )
    recent_actual = when(age < RECENT_OBSERVATIONS, actual)
    recent_slope = when(
        count("*") >= RECENT_OBSERVATIONS, regr_slope(recent_actual, -age)
    ).otherwise(0.0)
    return indexed_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"),
        F.max("yyyy_mm").alias("latest_month"),
        min_by(actual, age).alias("latest_actual"),
        avg(recent_actual).alias("recent_mean"),
        recent_slope.alias("recent_slope"),
        stddev("change").alias("volatility"),
        avg(actual).alias("mean_actual"),
        stddev(actual, sample=True).alias("std_actual"),
        F.min(actual).alias("min_actual"),
        F.max(actual).alias("max_actual"),
        coalesce(regr_intercept(actual, -age), avg(actual)).alias("trend_level"),
        coalesce(regr_slope(actual, -age), lit(0.0)).alias("trend_slope"),
        sort_array(collect_list(when(age < MONTHS_PER_YEAR, struct(age, actual))))[
            "actual"
        ].alias("last_year"),
        *[min_by(name, age).alias(name) for name in extra_cols],
    )


def validate_horizon(horizon: int) -> int:
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(
            f"The horizon must be from 1 to {MAX_HORIZON} months, not {horizon}."
        )
    return horizon


def explode_future_months(series: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into steps 1 to ``horizon``, setting ``yyyy_mm`` to ``latest_month`` plus ``step`` months."""
    steps = explode(sequence(lit(1), lit(validate_horizon(horizon))))
    return series.withColumn("step", steps).withColumn(
        "yyyy_mm", add_months("latest_month", "step")
    )
