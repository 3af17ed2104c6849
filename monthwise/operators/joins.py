"""Join helpers for attaching per-group and global aggregates to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a per-key lookup table, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A plain equi-join to an aggregate reuses the aggregate's partitioning and so sends a
    hot key to one task. Null-safe join keys force a separate shuffle of the lookup side, which keeps
    the split possible. They also mean that null keys match each other.

    Materialize ``lookup_df`` first if it may be small: Spark then knows its size and, if that is
    below the broadcast threshold, broadcasts it without shuffling ``df``.
    """
    if not keys:
        return with_totals(df, lookup_df)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    return df.withColumn("_totals", totals_df.select(struct("*")).scalar()).select(
        *df.columns, "_totals.*"
    )


def pivot_label_pair(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    prefixes: dict[str, str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot two labels into prefixed columns, keeping only the keys that have both labels.

    ``prefixes`` maps each of the two labels to the prefix for its ``value_cols``. ``df`` must have at
    most one row per key and label.
    """
    left_df, right_df = (
        df.filter(col(label_col) == label).select(
            *keys, *[col(name).alias(prefix + name) for name in value_cols]
        )
        for label, prefix in prefixes.items()
    )
    return left_df.join(right_df, list(keys))
