"""Numeric column expressions that treat NaN, infinities and division by zero as missing values."""

import math
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    var_pop,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite, never null. Spark orders NaN above infinity, so a range check suffices."""
    value = to_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(F.abs(value) < math.inf, to_column(value))


def nonzero(value: ColumnOrName) -> Column:
    return when(to_column(value) != 0, to_column(value))


def safe_log1p(value: ColumnOrName) -> Column:
    """Return ln(1 + value) for finite values above -1, otherwise null."""
    return log1p(finite_or_null(value))


def clip(
    value: ColumnOrName,
    lower: Column | float | None,
    upper: Column | float | None = None,
) -> Column:
    """Clip a value to the given bounds. Null values stay null, and null bounds are ignored."""
    value = to_column(value)
    return when(value.isNotNull(), greatest(lit(lower), least(lit(upper), value)))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any column is null."""
    return reduce(operator.add, columns)


def once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``function``. Spark has no subexpression elimination in array lambdas."""
    return transform(array(value), function)[0]


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array from a single string literal, since ``lit`` makes one JVM call per element."""
    return split(lit(" ".join(repr(float(value)) for value in values)), " ").cast(
        "array<double>"
    )


def array_sum(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: ColumnOrName) -> Column:
    return try_divide(array_sum(values), size(values))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays, or null if they differ in length or contain a null."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(100.0 * to_column(numerator), to_column(denominator))


def gain_pct(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage reduction in error from ``before`` to ``after``, or null if ``before`` is 0."""
    return percent(to_column(before) - to_column(after), before)


def round_significant(value: ColumnOrName, digits: int) -> Column:
    """Round to significant digits so that floating-point summation order does not affect rankings."""
    value = to_column(value)
    return when(
        value.isNotNull(), format_string(f"%.{digits - 1}e", value).cast("double")
    )


def label_by_threshold(
    value: ColumnOrName, thresholds: Mapping[str, float], default_label: str
) -> Column:
    """Return the label of the highest threshold the value exceeds, or ``default_label`` if it exceeds none."""
    label = lit(default_label)
    for name, threshold in sorted(thresholds.items(), key=lambda item: item[1]):
        label = when(to_column(value) > threshold, name).otherwise(label)
    return label


def content_digest(*values: ColumnOrName) -> Column:
    """Aggregate a group's values into a checksum string that is independent of row order."""
    return F.sum(xxhash64(*values).cast("decimal(28, 0)")).cast("string")


def varies(value: ColumnOrName) -> Column:
    """Return whether a group contains at least two distinct values.

    Merging partial variances introduces rounding error, so checking for zero variance would be unreliable.
    """
    return coalesce(F.min(value) < F.max(value), lit(False))


def variance(value: ColumnOrName, sample: bool = False) -> Column:
    """Return a group's variance, which is exactly 0 for a constant group."""
    estimate = var_samp(value) if sample else var_pop(value)
    return when(varies(value), estimate).when(estimate.isNotNull(), 0.0)


def stddev(value: ColumnOrName, sample: bool = False) -> Column:
    """Return a group's standard deviation, which is exactly 0 for a constant group."""
    return sqrt(variance(value, sample))
