"""Distribution statistics: summaries, box plots, histograms, densities, correlations and skewness.

The grouped operators take a long-format DataFrame with grouping ``keys`` and a ``value`` column, and
use only finite values.
"""

import itertools
import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    exp,
    explode,
    floor,
    inline,
    least,
    lit,
    log1p,
    map_from_arrays,
    month,
    percentile_approx,
    posexplode,
    sequence,
    skewness,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from monthwise.functions.numeric import (
    clip,
    stddev,
    finite_or_null,
    is_finite,
    percent,
    varies,
)
from monthwise.functions.rules import PERCENT_UNIT
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.quantiles import QUARTILES, exact_quantiles
from monthwise.schemas import SERIES_KEY
from monthwise.session import materialize, create_small_df

WHISKER_IQR_MULTIPLIER = 1.5
LARGE_SERIES, FAIRLY_LARGE_SERIES = 1000, 100
_MIN_LARGE_SERIES = 5
_EDGE_TOLERANCE = 1e-9
# Beyond 11 bandwidths a Gaussian kernel is below 1e-26 and cannot change a reported density.
_KERNEL_CUTOFF = 11
# Within the cutoff, this cell width and number of series terms approximate the kernels to 14 digits.
_CELLS_PER_BANDWIDTH, _KERNEL_TERMS = 16, 12
_MIN_DENSITY = 1e-12


def describe(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quantiles per group."""
    stats_df = (
        _filter_finite(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            avg("value").alias("mean_value"),
            stddev("value", sample=True).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return skew_aware_join(stats_df, exact_quantiles(df, keys, "value", levels), keys)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate percentiles per group in one pass, with a rank error of at most 1/accuracy."""
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    estimates_df = (
        _filter_finite(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    return estimates_df.select(
        "*", explode("estimates").alias("pct", "estimate")
    ).select(*keys, "pct", "n", "estimate")


def box_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and outlier counts."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(
        q1 - fence_offset - _EDGE_TOLERANCE, q3 + fence_offset + _EDGE_TOLERANCE
    )
    return (
        skew_aware_join(
            _filter_finite(df),
            materialize(exact_quantiles(df, keys, "value", QUARTILES)),
            keys,
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def histogram(df: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins."""
    padding = when(varies("value"), 0.0).otherwise(0.5)
    bounds = (F.min("value") - padding).alias("low"), (F.max("value") + padding).alias(
        "high"
    )
    bounds_df = materialize(_filter_finite(df).groupBy(*keys).agg(*bounds))
    low = col("low")
    span = col("high") - col("low")
    bin_no = least(
        floor(num_bins * (col("value") - low) / span + _EDGE_TOLERANCE),
        lit(num_bins - 1),
    )
    counts_df = (
        skew_aware_join(_filter_finite(df), bounds_df, keys)
        .groupBy(*keys, bin_no.cast("int").alias("bin_no"))
        .count()
    )
    return skew_aware_join(
        _explode_range(bounds_df, "bin_no", num_bins),
        counts_df,
        [*keys, "bin_no"],
        "left",
    ).select(
        *keys,
        "bin_no",
        (low + col("bin_no") * span / num_bins).alias("bin_low"),
        (low + (col("bin_no") + 1) * span / num_bins).alias("bin_high"),
        coalesce("count", lit(0)).alias("n"),
    )


def density(df: DataFrame, keys: Sequence[str], num_points: int) -> DataFrame:
    """Estimate the Gaussian kernel density on a uniform grid using Scott's rule; constant groups are skipped.

    Values are binned into narrow cells, and their kernels' power series about the cell centre are summed, as
    in the fast Gauss transform. Each cell, rather than each value, then contributes to grid points within the cutoff.
    """
    grid_params_df = materialize(
        _filter_finite(df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            ((F.max("value") - F.min("value")) / (num_points - 1)).alias("spacing"),
            (stddev_samp("value") * F.pow(F.count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(col("spacing") > 0)
    )
    bandwidth = col("bandwidth")
    grid_x = col("low") + col("grid_no") * col("spacing")
    scaled_value = (col("value") - col("low")) / bandwidth
    centre = (floor(scaled_value * _CELLS_PER_BANDWIDTH) + 0.5) / _CELLS_PER_BANDWIDTH
    offset = col("offset")
    terms = itertools.accumulate(
        [offset] * (_KERNEL_TERMS - 1), operator.mul, initial=col("kernel")
    )
    cells_df = (
        skew_aware_join(_filter_finite(df), grid_params_df, keys)
        .withColumns({"centre": centre, "offset": scaled_value - centre})
        .withColumn("kernel", exp(-offset * offset / 2))
        .groupBy(*keys, "centre")
        .agg(array(*map(F.sum, terms)).alias("terms"))
    )
    first_grid_no, last_grid_no = (
        clip(
            round_fn((col("centre") + cutoff) * bandwidth / col("spacing")),
            0,
            num_points - 1,
        )
        for round_fn, cutoff in ((floor, -_KERNEL_CUTOFF), (ceil, _KERNEL_CUTOFF))
    )
    distance = col("distance")
    power_series = lit(0.0)
    for power in reversed(range(_KERNEL_TERMS)):
        power_series = col("terms")[power] + power_series * distance / (power + 1)
    weights_df = (
        skew_aware_join(cells_df, grid_params_df, keys)
        .withColumn(
            "grid_no",
            explode(sequence(first_grid_no.cast("int"), last_grid_no.cast("int"))),
        )
        .withColumn("distance", (grid_x - col("low")) / bandwidth - col("centre"))
        .groupBy(*keys, "grid_no")
        .agg(F.sum(power_series * exp(-distance * distance / 2)).alias("weight"))
    )
    estimate = col("weight") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return skew_aware_join(
        _explode_range(grid_params_df, "grid_no", num_points),
        weights_df,
        [*keys, "grid_no"],
        "left",
    ).select(
        *keys,
        "grid_no",
        grid_x.alias("grid_x"),
        bandwidth,
        when(estimate >= _MIN_DENSITY, estimate).otherwise(0.0).alias("density"),
    )


def correlations(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of measures, over rows where both are finite."""
    pairs = list(itertools.combinations_with_replacement(measures, 2))
    x, y = col("x"), col("y")
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    pair_structs = [struct(col(a).alias("x"), col(b).alias("y")) for a, b in pairs]
    correlations_df = (
        df.select(
            *[finite_or_null(value).alias(name) for name, value in measures.items()]
        )
        .select(posexplode(array(*pair_structs)).alias("pair", "entry"))
        .select("pair", "entry.*")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            when(varies(x) & varies(y), clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    symmetric_pairs = sorted(
        {
            (pair_idx, *ordered)
            for pair_idx, pair in enumerate(pairs)
            for ordered in (pair, pair[::-1])
        }
    )
    pairs_df = create_small_df(
        df.sparkSession, symmetric_pairs, "pair int, measure_a string, measure_b string"
    )
    return pairs_df.join(correlations_df, "pair", "left").fillna({"n": 0}).drop("pair")


def seasonal_profile(reports_df: DataFrame, unit: str = PERCENT_UNIT) -> DataFrame:
    """Compute the mean actual per month of the year for indicators with the given unit."""
    is_usable = (
        (col("indicator_unit") == unit)
        & col("yyyy_mm").isNotNull()
        & is_finite("monthly_actual")
    )
    return (
        reports_df.filter(is_usable)
        .groupBy(month("yyyy_mm").alias("month_of_year"))
        .agg(F.count("*").alias("n"), avg("monthly_actual").alias("mean_actual"))
    )


def series_skewness(reports_df: DataFrame) -> DataFrame:
    """Compute raw and log-scale population skewness for each non-constant series with at least three values."""
    actual = col("monthly_actual")
    return (
        _filter_log_domain(reports_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n"),
            F.max(actual).alias("max_actual"),
            skewness(actual).alias("skew_raw"),
            skewness(log1p(actual)).alias("skew_log"),
            varies(actual).alias("varies"),
        )
        .filter((col("n") >= 3) & col("varies"))
        .drop("varies")
        .withColumn("improvement", F.abs("skew_raw") - F.abs("skew_log"))
    )


def flag_skew_reduction_extremes(
    skewness_df: DataFrame, n: int = 5, large_threshold: float = LARGE_SERIES
) -> DataFrame:
    """Flag the top and bottom ``n`` large-valued series by how much a log transform reduces their skewness."""
    skewness_df = materialize(skewness_df)
    improvement = F.round("improvement", 9)

    def is_in_top_n(order_by: Column) -> Column:
        top_df = (
            skewness_df.filter(col("max_actual") > large_threshold)
            .orderBy(order_by, *SERIES_KEY)
            .limit(n)
        )
        return array_contains(
            top_df.agg(collect_list(struct(*SERIES_KEY))).scalar(), struct(*SERIES_KEY)
        )

    return skewness_df.withColumns(
        {
            "most_improved": is_in_top_n(improvement.desc()),
            "least_improved": is_in_top_n(improvement.asc()),
        }
    )


def large_series_threshold(max_actual_col: str = "max_actual") -> Column:
    """Build an aggregate giving the threshold a series' maximum must exceed to be large, lowered if too few qualify."""
    has_enough_series = (
        count_if(col(max_actual_col) > LARGE_SERIES) >= _MIN_LARGE_SERIES
    )
    return when(has_enough_series, LARGE_SERIES).otherwise(FAIRLY_LARGE_SERIES)


def count_series_above_thresholds(
    reports_df: DataFrame, thresholds: Sequence[int] = (100, 500, 1000, 5000)
) -> DataFrame:
    """Count the series whose maximum exceeds each threshold, and flag the threshold that defines a large series."""
    maxima_df = (
        _filter_log_domain(reports_df)
        .groupBy(*SERIES_KEY)
        .agg(F.max("monthly_actual").alias("max_actual"))
    )

    def summarize_threshold(threshold: int) -> Column:
        count_above = count_if(col("max_actual") > threshold)
        return struct(
            lit(threshold).alias("threshold"),
            F.count("*").alias("series_total"),
            count_above.alias("series_above"),
            percent(count_above, F.count("*")).alias("share_pct"),
            (large_series_threshold() == threshold).alias("is_chosen"),
        )

    return maxima_df.agg(
        array(*map(summarize_threshold, thresholds)).alias("rows")
    ).select(inline("rows"))


def _filter_finite(df: DataFrame) -> DataFrame:
    return df.filter(is_finite("value"))


def _explode_range(df: DataFrame, name: str, count: int) -> DataFrame:
    return df.withColumn(name, explode(sequence(lit(0), lit(count - 1))))


def _filter_log_domain(reports_df: DataFrame) -> DataFrame:
    return reports_df.dropna(subset=SERIES_KEY).filter(
        is_finite("monthly_actual") & (col("monthly_actual") > -1)
    )
