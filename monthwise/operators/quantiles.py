"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    log,
    signum,
    size,
    sort_array,
    when,
)

from monthwise.functions.numeric import ColumnOrName, to_column, finite_or_null
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import (
    apply_by_group_size,
    hash_prefixed_keys,
    with_running_total,
)
from monthwise.session import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Log-scale buckets are 0.4% wide, so their number depends on the value range, not the row count.
_BANDS_PER_LOG = 256
_LOWEST_LOG = -746


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    levels: Mapping[str, float],
    largest: int | None = None,
) -> DataFrame:
    """Compute quantiles of the finite values, with one row per group and one column per probability in ``levels``.

    Only small groups are sorted in memory in a single task. For large groups, quantile positions are found
    from cumulative value counts. ``largest`` is the size of the largest group, if already known.
    """

    def compute_in_memory(input_df: DataFrame) -> DataFrame:
        arrays_df = _collect_sorted_values(input_df, keys, ["_value"])
        return arrays_df.select(
            *keys,
            *[
                _quantile_from_sorted("_value", level).alias(name)
                for name, level in levels.items()
            ]
        )

    values_df = df.select(
        *keys, finite_or_null(to_column(value).cast("double")).alias("_value")
    )
    return apply_by_group_size(
        values_df,
        keys,
        compute_in_memory,
        lambda input_df: _quantiles_from_counts(input_df, keys, levels),
        largest,
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    largest: int | None = None,
) -> DataFrame:
    """Return one row per group, with the median of the finite values of each named expression."""

    def compute_in_memory(input_df: DataFrame) -> DataFrame:
        arrays_df = _collect_sorted_values(input_df, keys, list(values))
        return arrays_df.select(
            *keys, *[_quantile_from_sorted(name, 0.5).alias(name) for name in values]
        )

    def compute_from_counts(input_df: DataFrame) -> DataFrame:
        long_df = input_df.unpivot(list(keys), list(values), "_name", "_value")
        medians_df = _quantiles_from_counts(long_df, [*keys, "_name"], {"_median": 0.5})
        return medians_df.groupBy(*keys).agg(
            *[
                F.max(when(col("_name") == name, col("_median"))).alias(name)
                for name in values
            ]
        )

    wide_df = df.select(
        *keys,
        *[
            finite_or_null(to_column(value).cast("double")).alias(name)
            for name, value in values.items()
        ]
    )
    return apply_by_group_size(
        wide_df, keys, compute_in_memory, compute_from_counts, largest
    )


def _collect_sorted_values(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collect sorted arrays per group, which shuffle much faster than the partial aggregates of ``percentile``."""
    return df.groupBy(*hash_prefixed_keys(keys)).agg(
        *[sort_array(collect_list(name)).alias(name) for name in value_cols]
    )


def _quantile_from_sorted(array_col: str, level: float) -> Column:
    position = (size(array_col) - 1) * level
    lower_idx = floor(position)
    upper_idx = ceil(position)
    lower = get(array_col, lower_idx.cast("int"))
    upper = get(array_col, upper_idx.cast("int"))
    return when(lower == upper, lower).otherwise(
        (upper_idx - position) * lower + (position - lower_idx) * upper
    )


def _quantiles_from_counts(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    counts_df = materialize(_count_near_quantiles(df, keys, levels.values()))
    cumulative_df = with_running_total(
        counts_df, keys, ["_value"], "_copies", "_through"
    )
    return cumulative_df.groupBy(*keys).agg(
        *[_interpolate(level).alias(name) for name, level in levels.items()]
    )


def _count_near_quantiles(
    df: DataFrame, keys: Sequence[str], levels: Collection[float]
) -> DataFrame:
    """Count occurrences of each value, keeping values distinct only near a requested quantile.

    Values outside every quantile's bracket are clamped to a bracket edge. This preserves their order, so
    the quantiles stay exact, and lets partial aggregation combine them before the shuffle.
    """
    value, edges = col("_value"), col("_edges")
    clamped = when(value.isNull(), value)
    for lower_idx in range(0, 2 * len(levels), 2):
        clamped = clamped.when(
            value <= edges[lower_idx + 1], greatest(value, edges[lower_idx])
        )
    return (
        skew_aware_join(df, materialize(_quantile_brackets(df, keys, levels)), keys)
        .groupBy(
            *keys,
            "_size",
            clamped.otherwise(edges[2 * len(levels) - 1]).alias("_value")
        )
        .agg(count(value).alias("_copies"))
    )


def _quantile_brackets(
    df: DataFrame, keys: Sequence[str], levels: Collection[float]
) -> DataFrame:
    """Compute each group's ``_size`` and the ``_edges`` bounding each quantile from log-scale bucket counts."""
    value = col("_value")
    window = Window.partitionBy(*keys)
    bucket = signum(value) * floor(
        (coalesce(log(F.abs(value)), lit(0.0)) - _LOWEST_LOG) * _BANDS_PER_LOG
    )
    edges = [
        F.min(
            when(col("_through") > round_fn((col("_size") - 1) * level), col(bound_col))
        )
        for level in sorted(levels)
        for round_fn, bound_col in ((floor, "_lowest"), (ceil, "_highest"))
    ]
    return (
        df.groupBy(*keys, bucket.cast("int").alias("_band"))
        .agg(
            count(value).alias("_copies"),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
        )
        .withColumns(
            {
                "_size": F.sum("_copies").over(window),
                "_through": F.sum("_copies").over(window.orderBy("_band")),
            }
        )
        .groupBy(*keys)
        .agg(F.max("_size").alias("_size"), array(*edges).alias("_edges"))
    )


def _interpolate(level: float) -> Column:
    position = (col("_size") - 1) * level
    lower = F.min(when(col("_through") > floor(position), col("_value")))
    upper = F.min(when(col("_through") > ceil(position), col("_value")))
    return lower + (upper - lower) * F.max(position - floor(position))
