"""Forecast error metrics as aggregate expressions. Rows with a null actual or prediction are ignored."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit, sqrt, try_divide, when

from monthwise.functions.numeric import (
    ColumnOrName,
    to_column,
    stddev,
    nonzero,
    variance,
)

# Policies for zero actuals. Each maps |actual| to the denominator of the percentage error.
_ZERO_DENOMINATOR_POLICIES = {
    "skip": nonzero,
    "unit": lambda abs_actual: when(abs_actual == 0, 1.0).otherwise(abs_actual),
    "floor": lambda abs_actual: greatest(abs_actual, lit(1e-8)),
    "epsilon": lambda abs_actual: greatest(abs_actual, lit(sys.float_info.epsilon)),
}


def mae(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    return avg(F.abs(to_column(actual) - to_column(prediction)))


def mse(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    error = to_column(actual) - to_column(prediction)
    return avg(error * error)


def rmse(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    return sqrt(mse(actual, prediction))


def percentage_error(
    actual: ColumnOrName = "actual",
    prediction: ColumnOrName = "prediction",
    zeros: str = "skip",
) -> Column:
    """Return each row's absolute error as a percentage of its actual value."""
    if zeros not in _ZERO_DENOMINATOR_POLICIES:
        raise ValueError(
            f"zeros must be one of {sorted(_ZERO_DENOMINATOR_POLICIES)}, not {zeros!r}"
        )
    return (
        100
        * F.abs(to_column(actual) - to_column(prediction))
        / _ZERO_DENOMINATOR_POLICIES[zeros](F.abs(actual))
    )


def mape(
    actual: ColumnOrName = "actual",
    prediction: ColumnOrName = "prediction",
    zeros: str = "skip",
) -> Column:
    """Return the mean absolute percentage error.

    ``zeros`` controls how zero actuals are handled: 'skip' excludes the row, 'unit' divides by 1,
    'floor' by 1e-8 and 'epsilon' by the machine epsilon.
    """
    return avg(percentage_error(actual, prediction, zeros))


def r2(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the coefficient of determination (R-squared), or null if all actuals are equal."""
    paired_actual = when(to_column(prediction).isNotNull(), to_column(actual))
    return 1 - try_divide(mse(actual, prediction), variance(paired_actual))


def error_metrics(
    actual: ColumnOrName = "actual",
    prediction: ColumnOrName = "prediction",
    zeros: str = "skip",
    prefix: str = "",
) -> list[Column]:
    """Return the aggregate columns mae, rmse and mape."""
    return [
        mae(actual, prediction).alias(f"{prefix}mae"),
        rmse(actual, prediction).alias(f"{prefix}rmse"),
        mape(actual, prediction, zeros).alias(f"{prefix}mape"),
    ]


def regression_metrics(
    actual: ColumnOrName = "actual", prediction: ColumnOrName = "prediction"
) -> list[Column]:
    """Return the aggregate columns n, mae, mse, rmse, residual_std and r2."""
    residual = to_column(actual) - to_column(prediction)
    return [
        count(residual).alias("n"),
        mae(actual, prediction).alias("mae"),
        mse(actual, prediction).alias("mse"),
        rmse(actual, prediction).alias("rmse"),
        stddev(residual).alias("residual_std"),
        r2(actual, prediction).alias("r2"),
    ]
