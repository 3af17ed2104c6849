"""Skew-safe row numbers, running totals, ranks and top-k that never sort a large group in one task.

A window function processes each group in a single task. That is fine for a series aggregated to one
row per month, but groups of raw rows are unbounded. These operators check group sizes first. Groups
above ``spark.monthwise.maxGroupRows`` are range-partitioned, with totals carried across partitions.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from monthwise.functions.numeric import ColumnOrName
from monthwise.operators.joins import skew_aware_join
from monthwise.session import materialize, create_small_df, get_task_count

GROUP_LIMIT_SETTING = "spark.monthwise.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 100_000
_MAX_LISTED_KEYS = 10_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def hash_prefixed_keys(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash to the keys. Groups are unchanged, but sorting avoids most long string comparisons."""
    return [xxhash64(*keys), *keys] if keys else []


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    largest: int | None = None,
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large``, which must handle any size, to the rest.

    This costs one partially aggregated count by key, skipped if the known maximum group size, ``largest``,
    is within the limit. If there are too many large groups to collect their keys, ``large`` gets all rows.
    """
    if largest is not None and largest <= get_max_group_rows(df.sparkSession):
        return small(df)
    sizes_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    large_groups = (
        sizes_df.filter(col("_rows") > get_max_group_rows(df.sparkSession))
        .orderBy("_rows")
        .take(_MAX_LISTED_KEYS + 1)
    )
    if not large_groups:
        return small(df)
    if not keys or len(large_groups) > _MAX_LISTED_KEYS:
        return large(df)
    large_groups_df = broadcast(
        create_small_df(df.sparkSession, large_groups, sizes_df.schema)
    )
    return small(skew_aware_join(df, large_groups_df, keys, "left_anti")).unionByName(
        large(skew_aware_join(df, large_groups_df, keys, "left_semi"))
    )


def with_global_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number in the given order, and return the result with its row count.

    One distributed sort numbers the rows within each range partition; partition sizes give the offsets.
    The sorted rows are materialized because recomputing them could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(name, monotonically_increasing_id())
    )
    materialized_df = materialized_df.withColumn("_range", shiftright(name, _ROW_BITS))
    partition_sizes = dict(sorted(materialized_df.groupBy("_range").count().collect()))
    offsets = itertools.accumulate(partition_sizes.values(), initial=1)
    offsets_df = create_small_df(
        df.sparkSession, zip(partition_sizes, offsets), "_range long, _start long"
    )
    row_number = col("_start") + col(name) % (1 << _ROW_BITS)
    numbered_df = materialized_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(name)
    )
    return numbered_df, sum(partition_sizes.values())


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row."""

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def sum_across_partitions(input_df: DataFrame) -> DataFrame:
        range_keys = ["_range", *keys]
        num_partitions = get_task_count(input_df.sparkSession)
        partitioned_df = materialize(
            input_df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
                "_range", spark_partition_id()
            )
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
        offsets_df = (
            partitioned_df.groupBy(*range_keys)
            .agg(F.sum(weight).alias("_carried"))
            .withColumn("_carried", F.sum("_carried").over(preceding_window))
            .filter(col("_carried").isNotNull())
        )
        local_totals_df = partitioned_df.repartitionById(
            num_partitions, "_range"
        ).withColumn(name, cumulative_sum(*range_keys))
        return (
            skew_aware_join(local_totals_df, broadcast(offsets_df), range_keys, "left")
            .withColumn(name, col(name) + coalesce("_carried", lit(0)))
            .drop("_range", "_carried")
        )

    if not keys:
        return sum_across_partitions(df)
    return apply_by_group_size(
        df,
        keys,
        lambda input_df: input_df.withColumn(name, cumulative_sum(*keys)),
        sum_across_partitions,
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return with_running_total(df, keys, order_by, lit(1), name)


def with_tied_ranks(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, ties: str, name: str
) -> DataFrame:
    """Add average ranks to a frequency table with one row per distinct value and its count in ``ties``."""
    max_rank_df = with_running_total(counts_df, keys, [value_col], ties, name)
    return max_rank_df.withColumn(name, col(name) - (col(ties) - 1) / 2)


def with_average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Rank each group's rows from 1 by ascending value; tied rows share the mean of their ranks."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_ties"))
    )
    ranks_df = with_tied_ranks(counts_df, keys, value_col, "_ties", name).drop("_ties")
    return skew_aware_join(df, ranks_df, [*keys, value_col], "left")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank.

    Spark applies the limit in every map task, so even a skewed group shuffles only a few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], version: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` in each group, using partial aggregation."""
    latest_values = [max_by(name, version).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(F.max(version).alias(version), *latest_values)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of non-null values."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )


def top_values(df: DataFrame, column: str, n: int) -> list:
    """Return the ``n`` most frequent non-null values, ordered by descending count, then ascending value."""
    return [
        row[column]
        for row in value_counts(df, [column]).orderBy(desc("row_count"), column).take(n)
    ]


def keep_top_groups(df: DataFrame, column: str, n: int, rank: str) -> DataFrame:
    """Filter to the ``n`` largest groups and add each group's rank. The filter is pushed down to the scan."""
    top_keys = top_values(df, column, n)
    top_keys_array = lit(top_keys).cast(
        f"array<{df.schema[column].dataType.simpleString()}>"
    )
    return df.filter(col(column).isin(top_keys)).withColumn(
        rank, array_position(top_keys_array, col(column)).cast("int")
    )
