"""KPI business rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

from monthwise.functions.numeric import ColumnOrName, to_column
from monthwise.functions.text import null_if_empty

PERCENT_UNIT = "%"
COUNT_UNIT = "-"


def unit_label(unit: ColumnOrName = "indicator_unit") -> Column:
    return coalesce(null_if_empty(unit), lit("Unspecified"))


def target_unset(target: ColumnOrName = "monthly_target") -> Column:
    """Return whether the target is null, NaN or zero. Agencies report unset targets as blank or zero."""
    target = to_column(target)
    return target.isNull() | isnan(target) | (target == 0)


def is_percentage_by_name_or_level(
    name: ColumnOrName, max_value: ColumnOrName, mean: ColumnOrName
) -> Column:
    """Detect percentage KPIs for cross-series forecasts: the name indicates one, or max <= 100 and mean > 50."""
    has_percent_name = to_column(name).contains("% ") | to_column(name).rlike(
        "(?i)percent"
    )
    return coalesce(
        has_percent_name | ((to_column(max_value) <= 100) & (to_column(mean) > 50)),
        lit(False),
    )


def is_percentage_by_range(
    min_value: ColumnOrName, max_value: ColumnOrName, mean: ColumnOrName
) -> Column:
    """Detect percentage KPIs for per-series forecasts: all values are in [0, 100] and mean > 50."""
    return coalesce(
        (to_column(min_value) >= 0)
        & (to_column(max_value) <= 100)
        & (to_column(mean) > 50),
        lit(False),
    )


def target_gap(
    forecast: ColumnOrName, target: ColumnOrName, desired_change: ColumnOrName
) -> Column:
    """Return the difference between forecast and target, signed so that positive means better than target."""
    forecast = to_column(forecast)
    target = to_column(target)
    return when(to_column(desired_change) == "Decrease", target - forecast).otherwise(
        forecast - target
    )


def horizon_class(step: ColumnOrName = "step") -> Column:
    return (
        when(to_column(step) < 24, "short")
        .when(to_column(step) < 48, "medium")
        .otherwise("long")
    )
