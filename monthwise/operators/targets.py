"""Rates of unset and missed targets by unit, agency and series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_or,
    bround,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    month,
    split,
    when,
    year,
)

from monthwise.functions.numeric import stddev, finite_or_null, nonzero, percent
from monthwise.functions.rules import target_gap, target_unset, unit_label
from monthwise.operators.joins import skew_aware_join, with_totals
from monthwise.operators.quantiles import exact_quantiles
from monthwise.operators.shapes import WHISKER_IQR_MULTIPLIER
from monthwise.schemas import SERIES_KEY
from monthwise.session import materialize

UNEVEN_DEVIATION_PCT = 5


def zero_target_audit(reports: DataFrame) -> DataFrame:
    """Count the monthly and year-to-date targets that are exactly zero, per unit."""
    is_monthly_zero = col("monthly_target") == 0
    is_ytd_zero = col("ytd_target") == 0
    return (
        reports.groupBy(unit_label().alias("unit"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_monthly_zero).alias("zero_monthly"),
            count_if(is_ytd_zero).alias("zero_ytd"),
            count_if(is_monthly_zero | is_ytd_zero).alias("zero_either"),
        )
        .withColumn("zero_either_pct", percent("zero_either", "row_count"))
    )


def count_target_states(reports: DataFrame) -> DataFrame:
    """Build a contingency table of ``unset`` and ``set`` monthly target counts per agency."""
    return (
        reports.dropna(subset=["agency_name"])
        .groupBy("agency_name")
        .agg(
            count_if(target_unset()).alias("unset"),
            count_if(~target_unset()).alias("set"),
        )
    )


def crosstab_with_margins(state_counts: DataFrame) -> DataFrame:
    """Unpivot the contingency table to one row per cell, including row, column and grand totals."""
    sums = [coalesce(F.sum(state), lit(0)).alias(state) for state in ("unset", "set")]
    overall = state_counts.agg(
        lit("all").alias("scope"), lit("").alias("agency_name"), *sums
    )
    return (
        overall.unionByName(state_counts.withColumn("scope", lit("agency")))
        .withColumn("all", col("unset") + col("set"))
        .unpivot(
            ["scope", "agency_name"],
            ["unset", "set", "all"],
            "target_state",
            "row_count",
        )
    )


def classify_unset_rates(state_counts: DataFrame) -> DataFrame:
    """Classify each agency's unset-target rate against the quartiles across all agencies."""
    row_count = col("unset") + col("set")
    # Round to whole basis points so that comparisons with the quartiles and IQR fences are exact.
    basis_points = bround(10_000 * col("unset") / row_count)
    rates = materialize(
        state_counts.withColumns({"row_count": row_count, "points": basis_points})
    )
    rate_bps = col("points")
    q1 = col("q1")
    q3 = col("q3")
    stddev_bps = stddev(rate_bps, sample=True)
    overall = rates.agg(
        percent(F.sum("unset"), F.sum("row_count")).alias("overall_pct"),
        ((F.max(rate_bps) - F.min(rate_bps)) / 100).alias("range_pct"),
        percent(stddev_bps, avg(rate_bps)).alias("variation_pct"),
        coalesce(stddev_bps / 100 > UNEVEN_DEVIATION_PCT, lit(False)).alias(
            "is_uneven"
        ),
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    classified = with_totals(
        rates, exact_quantiles(rates, [], rate_bps, {"q1": 0.25, "q3": 0.75})
    ).select(
        "agency_name",
        "row_count",
        col("unset").alias("unset_count"),
        (rate_bps / 100).alias("rate_pct"),
        when(rate_bps > q3, "high")
        .when(rate_bps < q1, "low")
        .otherwise("normal")
        .alias("band"),
        (~rate_bps.between(q1 - fence_offset, q3 + fence_offset)).alias("is_extreme"),
    )
    return with_totals(classified, overall)


def build_scorecard(history: DataFrame) -> DataFrame:
    """Summarise targets set and met, the mean gap and the longest streak of misses per series and year.

    ``history`` must include ``monthly_target`` and ``desired_change``. A missing actual or target ends a streak.
    """
    gap = target_gap(
        "actual", nonzero(finite_or_null("monthly_target")), "desired_change"
    )
    # Use one bit per calendar month, so consecutive misses become consecutive set bits.
    miss_bitmask = bit_or(
        when(gap < 0, call_function("shiftleft", lit(1), month("yyyy_mm"))).otherwise(0)
    )
    yearly_stats = materialize(
        history.groupBy(*SERIES_KEY, year("yyyy_mm").alias("year")).agg(
            count("*").alias("months"),
            count(gap).alias("targeted"),
            count_if(gap >= 0).alias("met"),
            percent(count_if(gap >= 0), count(gap)).alias("met_pct"),
            avg(gap).alias("mean_gap"),
            length(array_max(split(F.bin(miss_bitmask), "0"))).alias(
                "longest_miss_run"
            ),
        )
    )
    agency_met_pct = percent(F.sum("met"), F.sum("targeted")).alias("agency_met_pct")
    return skew_aware_join(
        yearly_stats,
        yearly_stats.groupBy("agency_name", "year").agg(agency_met_pct),
        ["agency_name", "year"],
    )
