"""Holdouts, cross-validation folds and rolling origins."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    percentile,
    sequence,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
)

from monthwise.functions.numeric import ColumnOrName, to_column
from monthwise.operators.history import MONTHS_PER_YEAR, series_window
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import top_per_group, with_global_row_numbers
from monthwise.schemas import SERIES_KEY
from monthwise.session import create_small_df

SEED = 42
TEST_FRACTION = 0.2
TEST_START = datetime.date(2015, 9, 1)
TIME_ORDER = ["yyyy_mm", *SERIES_KEY]


@dataclass(frozen=True)
class Fold:
    """A split that tests on positions ``test_start`` to ``test_end`` and trains on the rest up to ``train_end``.

    Fold 0 is the final fit, whose model is kept. The other folds are only used for their predictions.
    """

    fold_no: int
    train_end: int
    test_start: int
    test_end: int

    def tests(self, position: int) -> bool:
        return self.test_start <= position <= self.test_end

    def trains(self, position: int) -> bool:
        return position <= self.train_end and not self.tests(position)

    def is_test(self) -> Column:
        return col("position").between(self.test_start, self.test_end)

    def is_train(self) -> Column:
        return (col("position") <= self.train_end) & ~self.is_test()

    @property
    def is_final(self) -> bool:
        return self.fold_no == 0

    def as_final(self) -> "Fold":
        return replace(self, fold_no=0)


def train_row_count(rows: int, test_fraction: float = TEST_FRACTION) -> int:
    """Return the number of training rows, rounded down without floating-point error."""
    return math.floor(rows * (1 - Fraction(str(test_fraction))))


def fit_row_count(n_train: int) -> int:
    """Return the training row count after holding out the last sixth, rounded down, for early stopping."""
    return n_train - n_train // 6


def holdout_fold(n_train: int, rows: int) -> Fold:
    """Return fold 0, which trains on the first ``n_train`` rows and tests on the rest."""
    return Fold(0, n_train, n_train + 1, rows)


def expanding_folds(rows: int, k: int) -> list[Fold]:
    """Return expanding-window folds that test the last k blocks of ``rows // (k + 1)`` rows; empty if too few rows."""
    test_size = rows // (k + 1)
    train_ends = [rows - (k - i) * test_size for i in range(k)] if test_size else []
    return [
        Fold(fold_no, end, end + 1, end + test_size)
        for fold_no, end in enumerate(train_ends, 1)
    ]


def blocked_folds(rows: int, k: int) -> list[Fold]:
    """Return k contiguous folds, each trained on all other rows, including later ones; empty if too few rows."""
    return (
        [Fold(i + 1, rows, rows * i // k + 1, rows * (i + 1) // k) for i in range(k)]
        if rows >= k
        else []
    )


def describe_expanding_folds(
    observed: DataFrame, fold_counts: Sequence[int]
) -> DataFrame:
    """Return the sizes, boundary months and mean actuals of the expanding folds for each fold count."""
    actuals = observed.select(*TIME_ORDER, "report_id", "monthly_actual")
    numbered, n = with_global_row_numbers(
        actuals, [*TIME_ORDER, "report_id"], "position"
    )
    later_blocks = floor((n - col("position")) / floor(n / (col("folds") + 1)))
    blocks = (
        numbered.withColumn("folds", explode(lit(list(fold_counts))))
        .filter(col("folds") < n)
        .withColumn(
            "fold_no", greatest(lit(0), col("folds") - later_blocks).cast("int")
        )
        .groupBy("folds", "fold_no")
        .agg(
            count("*").alias("n_test"),
            F.sum("monthly_actual").alias("amount"),
            F.min("yyyy_mm").alias("test_start"),
            F.max("yyyy_mm").alias("test_end"),
            min_by("report_id", "position").alias("first_test_report_id"),
        )
    )
    train_window = (
        Window.partitionBy("folds")
        .orderBy("fold_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.select(
        "folds",
        "fold_no",
        F.sum("n_test").over(train_window).alias("n_train"),
        "n_test",
        F.max("test_end").over(train_window).alias("train_end"),
        "test_start",
        "test_end",
        "first_test_report_id",
        (F.sum("amount").over(train_window) / F.sum("n_test").over(train_window)).alias(
            "train_mean"
        ),
        (col("amount") / col("n_test")).alias("test_mean"),
    ).filter(col("fold_no") > 0)


def split_by_date(
    df: DataFrame, output_col: str, test_start: datetime.date = TEST_START
) -> DataFrame:
    return df.withColumn(output_col, _split_label(col("yyyy_mm") < test_start))


def split_by_quantile(
    df: DataFrame, output_col: str, quantile: float = 0.8
) -> DataFrame:
    """Label rows up to and including the interpolated date quantile as 'train', so no month spans both sets."""
    per_month = df.groupBy(unix_date("yyyy_mm").alias("day")).count()
    cutoff_day = per_month.agg(percentile("day", quantile, col("count"))).scalar()
    return df.withColumn(output_col, _split_label(unix_date("yyyy_mm") <= cutoff_day))


def split_last_rows(
    df: DataFrame,
    output_col: str,
    row_id: str,
    test_rows: int = MONTHS_PER_YEAR,
    min_train: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Hold out the last rows of each series for testing; label series with too few training rows as 'skipped'."""
    min_rows = test_rows + min_train
    sort_key = struct("yyyy_mm", row_id)
    latest_rows = top_per_group(
        df, SERIES_KEY, [desc("yyyy_mm"), desc(row_id)], min_rows, "age"
    )
    boundaries = latest_rows.groupBy(*SERIES_KEY).agg(
        when(
            count("*") == min_rows, F.min(when(col("age") <= test_rows, sort_key))
        ).alias("_first_test")
    )
    label = when(col("_first_test").isNull(), "skipped").otherwise(
        _split_label(sort_key < col("_first_test"))
    )
    return (
        skew_aware_join(df, boundaries, SERIES_KEY)
        .withColumn(output_col, label)
        .drop("_first_test")
    )


def seeded_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)


def split_random(
    df: DataFrame,
    output_col: str,
    row_id: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag a random fraction of the rows as test rows, independent of row order and partitioning."""
    return df.withColumn(output_col, seeded_uniform(seed, row_id) < test_fraction)


@dataclass(frozen=True)
class RollingOrigins:
    """Backtest splits over a panel's distinct months, numbered from 1.

    Split i trains through month ``min_train - 1 + i`` and tests the next ``horizon`` months. The
    panel's last month is never tested, as it is usually incomplete.
    """

    months: tuple[datetime.date, ...]
    min_train: int = 36
    horizon: int = 6

    @classmethod
    def of(
        cls, df: DataFrame, min_train: int = 36, horizon: int = 6
    ) -> "RollingOrigins":
        months = df.select("yyyy_mm").dropna().distinct().collect()
        return cls(tuple(sorted(row.yyyy_mm for row in months)), min_train, horizon)

    @property
    def folds(self) -> list[Fold]:
        """The splits, with month numbers as positions."""
        if len(self.months) < self.min_train + 2 * self.horizon:
            return []
        origins = range(self.min_train, len(self.months) - self.horizon)
        return [
            Fold(i, origin, origin + 1, origin + self.horizon)
            for i, origin in enumerate(origins, 1)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the splits and their date ranges as a DataFrame with at most one row per calendar month."""
        rows = [
            (
                fold.fold_no,
                *[
                    self.months[i - 1]
                    for i in (1, fold.train_end, fold.test_start, fold.test_end)
                ],
            )
            for fold in self.folds
        ]
        schema = "split_id int, train_start date, train_end date, test_start date, test_end date"
        return create_small_df(spark, rows, schema)

    def number_months(self, df: DataFrame) -> DataFrame:
        """Add the 1-based month index as ``month_no``."""
        calendar = create_small_df(
            df.sparkSession, enumerate(self.months, 1), "month_no int, yyyy_mm date"
        )
        return df.join(broadcast(calendar), "yyyy_mm")

    def expand(
        self, monthly: DataFrame, test_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        """Return the last training row per series and split, with the test rows collected in ``tested``.

        ``monthly`` has one row per series and ``month_no``. Callers add cumulative aggregates to those
        rows first, which avoids duplicating the training rows for every split.
        """
        next_rows = collect_list(struct("month_no", *test_cols)).over(
            series_window().rowsBetween(1, self.horizon)
        )
        last_origin = self.min_train + len(self.folds) - 1
        origin_ranges = monthly.withColumns(
            {
                "tested": next_rows,
                "_from": greatest("month_no", lit(self.min_train)),
                "_to": least(
                    lead("month_no").over(series_window()) - 1, lit(last_origin)
                ),
            }
        )
        origin = col("_origin")
        return (
            origin_ranges.filter(col("_from") <= col("_to"))
            .withColumn("_origin", explode(sequence("_from", "_to")))
            .withColumn("split_id", origin - (self.min_train - 1))
            .withColumn(
                "tested",
                F.filter(
                    "tested", lambda row: row["month_no"] <= origin + self.horizon
                ),
            )
            .drop("_from", "_to", "_origin")
        )


def rolling_origin_sizes(
    observed: DataFrame, origins: RollingOrigins, min_train: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Count the training and test rows per series and split, omitting splits where the series has no rows."""
    counts = origins.number_months(
        observed.groupBy(*SERIES_KEY, "yyyy_mm").agg(count("*").alias("rows"))
    )
    # An empty month 0 is a placeholder for the last training row of a series that starts in a test window.
    placeholders = counts.select(
        *SERIES_KEY, lit(0).alias("month_no"), lit(0).alias("rows")
    ).distinct()
    cumulative_counts = counts.unionByName(
        placeholders, allowMissingColumns=True
    ).withColumn("n_train", F.sum("rows").over(series_window()))
    n_test = aggregate("tested.rows", lit(0).cast("long"), lambda acc, rows: acc + rows)
    splits = origins.table(observed.sparkSession)
    return (
        origins.expand(cumulative_counts, ["rows"])
        .join(broadcast(splits), "split_id")
        .select(*SERIES_KEY, *splits.columns, "n_train", n_test.alias("n_test"))
        .filter((col("n_train") > 0) | (col("n_test") > 0))
        .withColumn("usable", (col("n_train") >= min_train) & (col("n_test") > 0))
    )


def _split_label(is_train: ColumnOrName) -> Column:
    return when(to_column(is_train), "train").otherwise("test")
