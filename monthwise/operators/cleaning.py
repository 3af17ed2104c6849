"""Type casting, imputation and filtering for a KPI panel."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    every,
    grouping_id,
    lit,
    log1p,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, NumericType, StringType

from monthwise.functions.numeric import finite_or_null, safe_log1p, nonzero, varies
from monthwise.functions.rules import COUNT_UNIT, PERCENT_UNIT, target_unset
from monthwise.functions.text import month_from_parts, parse_month, parse_number, strip
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.quantiles import exact_medians
from monthwise.schemas import (
    ACTUAL_COLS,
    MEASURE_COLS,
    SERIES_KEY,
    SOURCE_SCHEMA,
    TARGET_COLS,
)
from monthwise.session import materialize

COMMON_END_DATE = datetime.date(2017, 3, 31)
LOG_THRESHOLD = 1000


def parse_period(df: DataFrame) -> DataFrame:
    """Convert ``yyyy_mm`` to a month-start date, using the year and month columns only if that column is missing."""
    if "yyyy_mm" in df.columns:
        is_string = isinstance(df.schema["yyyy_mm"].dataType, StringType)
        return df.withColumn(
            "yyyy_mm",
            parse_month("yyyy_mm") if is_string else trunc("yyyy_mm", "month"),
        )
    if {"period_year", "period_month"} <= set(df.columns):
        return df.withColumn("yyyy_mm", month_from_parts("period_year", "period_month"))
    raise ValueError(
        f"No month columns: need yyyy_mm, or period_year and period_month, in {df.columns}."
    )


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Cast the numeric source columns in ``df`` to their schema types. Invalid values become null."""
    cast_exprs = {}
    for field in SOURCE_SCHEMA:
        if field.name not in df.columns or not isinstance(field.dataType, NumericType):
            continue
        expr = col(field.name).try_cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            is_string = isinstance(df.schema[field.name].dataType, StringType)
            expr = parse_number(field.name) if is_string else finite_or_null(expr)
        cast_exprs[field.name] = expr
    return df.withColumns(cast_exprs)


def nonzero_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    largest: int | None = None,
) -> DataFrame:
    """Compute ``<column>_median`` over finite, nonzero values per group, skipping rows with a null key."""
    value_exprs = {f"{name}_median": nonzero(name) for name in columns}
    return materialize(
        exact_medians(df.dropna(subset=list(keys)), keys, value_exprs, largest)
    )


def impute_targets(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    replace_zeros: bool = False,
    largest: int | None = None,
) -> DataFrame:
    """Impute null targets, and zeros if ``replace_zeros`` is set, with the series' median nonzero target.

    ``largest`` is the row count of the largest series; passing it avoids a scan.
    """
    targets = {
        name: nonzero(name) if replace_zeros else col(name)
        for name in TARGET_COLS
        if name in df.columns
    }
    if not targets:
        return df
    imputed_cols = {
        name: coalesce(target, f"{name}_median") for name, target in targets.items()
    }
    medians = nonzero_medians(df, keys, list(targets), largest)
    return (
        skew_aware_join(df, medians, keys, "left")
        .withColumns(imputed_cols)
        .select(df.columns)
    )


def replace_zero_targets(
    df: DataFrame, units: Sequence[str] = (PERCENT_UNIT, COUNT_UNIT)
) -> DataFrame:
    """Add flags and ``<target>_imputed``, replacing zeros in ``units`` with the indicator's cross-agency median."""
    keys = ["indicator_unit", "indicator_name"]
    df = df.withColumns({name: finite_or_null(name) for name in TARGET_COLS})
    is_selected_unit = col("indicator_unit").isin(*units)
    is_zero = {name: is_selected_unit & (col(name) == 0) for name in TARGET_COLS}
    new_cols = {
        f"{name}_imputed": when(is_zero[name], col(f"{name}_median")).otherwise(
            col(name)
        )
        for name in TARGET_COLS
    }
    new_cols["zero_target_flag"] = coalesce(
        is_zero["monthly_target"] | is_zero["ytd_target"], lit(False)
    )
    new_cols["target_unset"] = target_unset()
    medians = nonzero_medians(df.filter(is_selected_unit), keys, TARGET_COLS)
    return (
        skew_aware_join(df, medians, keys, "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def conditional_log1p(
    df: DataFrame,
    columns: Sequence[str] = ACTUAL_COLS,
    threshold: float = LOG_THRESHOLD,
) -> DataFrame:
    """Add ``<column>_log1p`` for each column with no null or negative values and a maximum above ``threshold``."""
    existing_cols = [name for name in columns if name in df.columns]
    if not existing_cols:
        return df
    check_results = df.agg(
        *[_should_log_transform(name, threshold) for name in existing_cols]
    ).first()
    return df.withColumns(
        {
            f"{name}_log1p": log1p(name)
            for name, passed in zip(existing_cols, check_results)
            if passed
        }
    )


def drop_constant_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop any of ``columns`` (default: all) with at most one distinct non-null value."""
    existing_cols = [name for name in df.columns if columns is None or name in columns]
    if not existing_cols:
        return df
    keep_flags = df.agg(*[varies(name) for name in existing_cols]).first()
    return df.drop(*[name for name, keep in zip(existing_cols, keep_flags) if not keep])


def clean_panel(raw_df: DataFrame) -> DataFrame:
    """Build the cleaned layer: cast types, add eligible log columns, impute targets and drop a constant ``frequency``.

    The input is scanned three times: for the table-level checks, the medians and the output rows.
    """
    typed_df = coerce_numeric(parse_period(raw_df))
    checks = {name: _should_log_transform(name) for name in ACTUAL_COLS} | {
        "frequency": varies("frequency")
    }
    checks = {
        name: check.alias(name)
        for name, check in checks.items()
        if name in typed_df.columns
    }
    is_total = col("level") > 0
    max_series_rows, *check_results = (
        typed_df.withColumn(
            "_series",
            xxhash64(
                *(name for name in SERIES_KEY if name in typed_df.columns), lit(0)
            ),
        )
        .rollup("_series")
        .agg(grouping_id().alias("level"), count("*").alias("rows"), *checks.values())
        .agg(
            F.max(when(~is_total, col("rows"))),
            *[bool_or(is_total & col(name)) for name in checks],
        )
        .first()
    )
    passed_checks = [name for name, passed in zip(checks, check_results) if passed]
    transformed_df = typed_df.withColumns(
        {f"{name}_log1p": log1p(name) for name in ACTUAL_COLS if name in passed_checks}
    )
    return impute_targets(
        (
            transformed_df
            if "frequency" in passed_checks
            else transformed_df.drop("frequency")
        ),
        largest=max_series_rows or 0,
    )


def log_scale_measures(df: DataFrame, unit: str = COUNT_UNIT) -> DataFrame:
    """Filter to one unit and add ``log_<measure>`` for each of the four measures."""
    log_cols = {f"log_{name}": safe_log1p(name) for name in MEASURE_COLS}
    return df.filter(col("indicator_unit") == unit).withColumns(log_cols)


def trim_indicator_names(df: DataFrame) -> DataFrame:
    """Normalize indicator names by stripping leading and trailing whitespace."""
    return df.withColumn("indicator_name", strip("indicator_name"))


def first_shared_indicator(df: DataFrame) -> str | None:
    """Return the first trimmed indicator name, in sort order, reported by two or more agencies."""
    by_indicator = trim_indicator_names(df.select(*SERIES_KEY)).groupBy(
        "indicator_name"
    )
    shared_df = by_indicator.agg(varies("agency_name").alias("is_shared")).filter(
        col("is_shared")
    )
    return shared_df.agg(F.min("indicator_name")).first()[0]


def select_series(
    df: DataFrame,
    indicator: str | None,
    agencies: Sequence[str] | None = None,
    only_actuals: bool = False,
) -> DataFrame:
    """Return dated reports for one indicator, matched on its trimmed name and optionally filtered by agency."""
    filtered_df = trim_indicator_names(df).filter(
        col("indicator_name") == strip(lit(indicator))
    )
    if agencies is not None:
        filtered_df = filtered_df.filter(col("agency_name").isin(list(agencies)))
    measures = [
        finite_or_null(name).alias(name)
        for name in ("monthly_actual", "monthly_target")
    ]
    required_cols = [
        "agency_name",
        "yyyy_mm",
        *(["monthly_actual"] if only_actuals else []),
    ]
    return filtered_df.select("report_id", *SERIES_KEY, "yyyy_mm", *measures).dropna(
        subset=required_cols
    )


def apply_cutoff(df: DataFrame, end_date: datetime.date = COMMON_END_DATE) -> DataFrame:
    return df.filter(col("yyyy_mm") <= end_date)


def unpivot_measures(
    df: DataFrame, ids: Sequence[str] = (), measures: Sequence[str] = MEASURE_COLS
) -> DataFrame:
    """Unpivot to one ``(measure, value)`` row per input row and measure, including nulls."""
    return df.unpivot(list(ids), list(measures), "measure", "value")


def _should_log_transform(name: str, threshold: float = LOG_THRESHOLD) -> Column:
    return every(coalesce(col(name) >= 0, lit(False))) & (F.max(name) > threshold)
