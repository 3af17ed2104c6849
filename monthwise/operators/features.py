"""Build calendar, lag and rolling-mean features and preprocess them for modelling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    lag,
    lit,
    quarter,
    sequence,
    year,
)
from pyspark.sql.types import NumericType

from monthwise.functions.numeric import ColumnOrName, finite_or_null, sum_columns
from monthwise.operators.history import series_window
from monthwise.operators.ordering import apply_by_group_size, with_row_numbers
from monthwise.operators.quantiles import exact_medians
from monthwise.schemas import SERIES_KEY, SERIES_MONTH_KEY

LAGS = {"m_act_lag1": 1, "m_act_lag3": 3, "m_act_lag12": 12}
ROLLING_MEANS = {"m_act_roll3": 3, "m_act_roll6": 6, "m_act_roll12": 12}
LOOKBACK = max(*LAGS.values(), *ROLLING_MEANS.values())
PAST_FEATURES = [*LAGS, *ROLLING_MEANS]
CALENDAR_FEATURES = ["year", "month", "quarter"]
HISTORY_FEATURES = [*PAST_FEATURES, *CALENDAR_FEATURES]
_BLOCK_ROWS = 500

# Numeric identifier and metadata columns with no predictive value.
IDENTIFIERS = (
    "row_id",
    "report_id",
    "indicator_seq",
    "parent_seq",
    "decimal_places",
    "period_year",
    "period_month",
)
# The label and columns derived from it, which are unavailable at forecast time.
SAME_MONTH_ACTUALS = (
    "actual",
    "monthly_actual",
    "ytd_actual",
    "monthly_actual_log1p",
    "ytd_actual_log1p",
)
EXCLUDED_FEATURES = (*IDENTIFIERS, *SAME_MONTH_ACTUALS)


class MissingFeaturesError(ValueError):
    """Raised when a DataFrame is missing too many of a model's features to be scored."""


def calendar_features(month: ColumnOrName = "yyyy_mm") -> dict[str, Column]:
    return {"year": year(month), "month": F.month(month), "quarter": quarter(month)}


def past_features(get_lag: Callable[[int], Column]) -> dict[str, Column]:
    """Build lag and rolling-mean expressions from ``get_lag(k)``. A mean is null if any of its inputs is null."""
    lag_exprs = {k: get_lag(k) for k in range(1, LOOKBACK + 1)}
    lag_features = {name: lag_exprs[k] for name, k in LAGS.items()}
    return lag_features | {
        name: sum_columns(lag_exprs[i] for i in range(k, 0, -1)) / k
        for name, k in ROLLING_MEANS.items()
    }


def next_step_features(recent_values: ColumnOrName) -> dict[str, Column]:
    """Build the next observation's lags and rolling means from an array of values ordered newest first."""
    return past_features(lambda k: get(recent_values, k - 1))


def examples(history: DataFrame) -> DataFrame:
    """Add lag, rolling-mean and calendar features, keeping rows with at least twelve prior observations."""
    return drop_incomplete(
        _with_past_features(history, "actual", series_window())
    ).withColumns(calendar_features())


def add_row_features(
    panel: DataFrame, row_id_col: str = "row_id", max_series_rows: int | None = None
) -> DataFrame:
    """Add row-based lags, rolling means and calendar features to a panel that may contain duplicate months.

    A series too large for one task is split into blocks by row number. Each block overlaps the
    previous one by ``LOOKBACK`` rows, enough to cover the longest lag. ``max_series_rows`` is the
    row count of the largest series, if known.
    """
    order_by = ["yyyy_mm", row_id_col]

    def compute_by_series(df: DataFrame) -> DataFrame:
        return _with_past_features(
            df, "monthly_actual", Window.partitionBy(*SERIES_KEY).orderBy(*order_by)
        )

    def compute_by_block(df: DataFrame) -> DataFrame:
        primary_block, last_block = (
            floor((col("_row") + offset) / _BLOCK_ROWS) for offset in (0, LOOKBACK)
        )
        blocks = with_row_numbers(df, SERIES_KEY, order_by, "_row").withColumn(
            "_block", explode(sequence(primary_block, last_block))
        )
        lagged_df = _with_past_features(
            blocks,
            "monthly_actual",
            Window.partitionBy(*SERIES_KEY, "_block").orderBy("_row"),
        )
        return lagged_df.filter(col("_block") == primary_block).drop("_row", "_block")

    valid_df = panel.dropna(subset=SERIES_MONTH_KEY).withColumns(calendar_features())
    return apply_by_group_size(
        valid_df, SERIES_KEY, compute_by_series, compute_by_block, max_series_rows
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] = PAST_FEATURES) -> DataFrame:
    return df.dropna(subset=list(columns))


def select_features(
    df: DataFrame,
    exclude: Sequence[str] = EXCLUDED_FEATURES,
    prefixes: Sequence[str] | None = None,
) -> list[str]:
    """Return the numeric column names not in ``exclude``, optionally filtered by prefix."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    feature_cols = [name for name in numeric_cols if name not in exclude]
    return (
        feature_cols
        if prefixes is None
        else [name for name in feature_cols if name.startswith(tuple(prefixes))]
    )


def fit_fill_values(train_df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's exact median over the training set, or 0 if it has no finite values."""
    if not features:
        return {}
    medians = exact_medians(train_df, [], {name: name for name in features}).first()
    return {name: medians[name] or 0.0 for name in features}


def fill_features(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def align_features(
    df: DataFrame, features: Sequence[str], max_missing: float
) -> DataFrame:
    """Add missing feature columns as 0, or raise if the missing fraction exceeds ``max_missing``."""
    missing_cols = [name for name in features if name not in df.columns]
    if len(missing_cols) > max_missing * len(features):
        raise MissingFeaturesError(
            f"{len(missing_cols)} of {len(features)} features are absent: {missing_cols}"
        )
    return df.withColumns(dict.fromkeys(missing_cols, lit(0.0)))


def _with_past_features(df: DataFrame, value_col: str, window: WindowSpec) -> DataFrame:
    lags = {f"_back{k}": lag(value_col, k).over(window) for k in range(1, LOOKBACK + 1)}
    return (
        df.withColumns(lags)
        .withColumns(past_features(lambda k: col(f"_back{k}")))
        .drop(*lags)
    )
