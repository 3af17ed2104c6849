"""Tail probabilities and quantile functions that Spark does not provide.

Most p-values are computed in pandas UDFs, on one aggregated row per test. Functions evaluated for every
row of a Q-Q plot or for every series use native Spark expressions.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    least,
    lit,
    log,
    pandas_udf,
    signum,
    sqrt,
    when,
)
from pyspark.sql.types import DoubleType

from monthwise.functions.numeric import ColumnOrName, to_column, sum_columns

MIN_P_VALUE = 1e-12

# Numerator and denominator coefficients, highest power first, of the three rational functions in
# Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile (inverse CDF) for a probability strictly between 0 and 1."""
    probability = to_column(probability)
    offset = probability - 0.5
    r = sqrt(-log(least(probability, 1 - probability)))
    tail_quantile = when(
        r <= 5, _evaluate_rational(_TAIL_COEFFICIENTS, r - 1.6)
    ).otherwise(_evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5))
    central_quantile = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, 0.180625 - offset * offset
    )
    return when(F.abs(offset) <= 0.425, central_quantile).otherwise(
        signum(offset) * tail_quantile
    )


def normal_p_value(z: ColumnOrName, two_sided: bool) -> Column:
    """Return the upper-tail or two-sided p-value for a z-score."""
    if two_sided:
        return _apply_scalar_udf(
            lambda value: _clamp_p_value(2 * _normal_tail(abs(value))), z
        )
    return _apply_scalar_udf(lambda value: _clamp_p_value(_normal_tail(value)), z)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value for a chi-square statistic."""
    return _apply_scalar_udf(
        lambda value, dof_value: _clamp_p_value(
            _regularized_upper_gamma(dof_value / 2, value / 2)
        ),
        statistic,
        dof,
    )


def closed_form_chi_square_p_value(
    statistic: ColumnOrName, dof: ColumnOrName, max_dof: int
) -> Column:
    """Return the upper-tail chi-square p-value in closed form, with one term per degree of freedom up to ``max_dof``."""
    x, dof = greatest(to_column(statistic) / 2, lit(0.0)), to_column(dof)
    series_sum = sum_columns(
        when(
            (dof > k) & (dof % 2 == k % 2), F.pow(x, k / 2) / math.gamma(k / 2 + 1)
        ).otherwise(0.0)
        for k in range(max_dof - 1)
    )
    p_value = least(exp(-x) * series_sum + dof % 2 * _erfc_sqrt(x), lit(1.0))
    return when(
        to_column(statistic).isNotNull(),
        when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
    )


def student_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Student's t statistic."""
    return _apply_scalar_udf(
        lambda value, dof_value: _clamp_p_value(_student_tails(value, dof_value)),
        t,
        dof,
    )


def student_critical_value(confidence_level: float, dof: ColumnOrName) -> Column:
    """Return the two-sided critical value of Student's t distribution at ``confidence_level``."""

    def bisect(dof_value: float) -> float:
        low, high = 0.0, math.pi / 2
        for _ in range(60):
            angle = (low + high) / 2
            low, high = (
                (angle, high)
                if _student_tails(math.tan(angle), dof_value) > 1 - confidence_level
                else (low, angle)
            )
        return math.tan(high)

    return _apply_scalar_udf(bisect, when(to_column(dof) > 0, to_column(dof)))


def _evaluate_rational(coefficients: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coefficient: acc * x + coefficient, polynomial)
        for polynomial in coefficients
    )
    return numerator / denominator


def _erfc_sqrt(x: Column) -> Column:
    """Compute erfc(sqrt(x)) to double precision using the corrected midpoint rule of Hunter and Regan (1972)."""
    quadrature_sum = sum_columns(
        math.exp(-(node**2)) / (x + node**2)
        for node in (0.25 + 0.5 * k for k in range(12))
    )
    return sqrt(x) * exp(-x) * quadrature_sum / math.pi + 2 / (
        1 + exp(4 * math.pi * sqrt(x))
    )


def _apply_scalar_udf(function: Callable[..., float], *args: ColumnOrName) -> Column:
    """Apply a scalar function as a pandas UDF, returning null where any argument is null or NaN."""

    @pandas_udf(DoubleType())
    def distribution(*columns: pd.Series) -> pd.Series:
        rows = zip(*columns)
        return pd.Series(
            [None if any(map(math.isnan, row)) else function(*row) for row in rows],
            dtype=float,
        )

    return distribution(*[to_column(arg).cast("double") for arg in args])


def _clamp_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _series(ratios: Iterable[float]) -> float:
    """Sum the series 1 + r1 + r1*r2 + ..., stopping at the first term too small to change the result."""
    result = term = 1.0
    for ratio in ratios:
        term *= ratio
        if result + term == result:
            break
        result += term
    return result


def _regularized_upper_gamma(shape: float, x: float) -> float:
    """Compute the regularized upper incomplete gamma function for integer and half-integer shapes."""
    if x <= 0 or math.isinf(x):
        return float(x <= 0)
    density = math.exp((shape - 1) * math.log(x) - x - math.lgamma(shape))
    if x < shape:
        return 1 - density * x / shape * _series(
            x / (shape + k) for k in itertools.count(1)
        )
    # Each integration by parts reduces the shape by one, terminating at 0 or 1/2.
    series_sum = (
        density * _series((shape - k) / x for k in range(1, int(shape)))
        if shape >= 1
        else 0.0
    )
    return series_sum + (math.erfc(math.sqrt(x)) if shape % 1 else 0.0)


def _student_tails(t: float, dof: float) -> float:
    """Compute the two-sided Student's t p-value using the hypergeometric series of the incomplete beta function."""
    t_squared = t * t
    if t_squared == 0 or math.isinf(t_squared):
        return float(t_squared == 0)
    if dof > 1000:
        # Use the normalizing transformation from Hill, "Algorithm 395: Student's t-distribution" (1970).
        y = (dof - 0.5) * math.log1p(t_squared / dof)
        b = 48 * (dof - 0.5) ** 2
        correction = (((-0.4 * y - 3.3) * y - 24) * y - 85.5) / (0.8 * y * y + 100 + b)
        return 2 * _normal_tail(((correction + y + 3) / b + 1) * math.sqrt(y))
    half_dof = dof / 2
    x = t_squared / (dof + t_squared)
    one_minus_x = dof / (dof + t_squared)
    prefactor = math.exp(
        math.lgamma(half_dof + 0.5)
        - math.lgamma(half_dof)
        + half_dof * math.log(one_minus_x)
    )
    prefactor *= math.sqrt(x / math.pi)
    if t_squared < 4:
        return 1 - 2 * prefactor * _series(
            x * (half_dof + 0.5 + k) / (1.5 + k) for k in itertools.count()
        )
    return (
        prefactor
        / half_dof
        * _series(
            one_minus_x * (half_dof + 0.5 + k) / (half_dof + 1 + k)
            for k in itertools.count()
        )
    )
