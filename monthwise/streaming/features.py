"""Next-month scoring features for each series, updated incrementally as reports arrive."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    pmod,
    size,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from monthwise.operators.features import LOOKBACK, PAST_FEATURES, next_step_features
from monthwise.operators.history import observed
from monthwise.schemas import SERIES_KEY
from monthwise.session import materialize
from monthwise.streaming.tables import PartitionedTable, start

# Number of series hash buckets in the feature table. Changing it breaks existing tables.
_NUM_BUCKETS = 32
# The Python call overhead per state key far exceeds the cost of updating a series, so series share state keys.
# Changing the number of keys breaks existing checkpoints.
_NUM_STATE_KEYS = 4096
_MIN_REPORT_ID = -(2**63)
_INPUT_COLS = [*SERIES_KEY, "day", "report_id", "monthly_actual"]
_STATE_SCHEMA = (
    "agencies array<string>, indicators array<string>,"
    " days array<array<int>>, report_ids array<array<long>>, actuals array<array<double>>"
)
_CHANGES_SCHEMA = (
    "agency_name string, indicator_name string, latest_day int, actuals array<double>"
)
_FEATURES_SCHEMA = (
    "agency_name string, indicator_name string, next_month date, "
    + "".join(f"{name} double, " for name in PAST_FEATURES)
    + "is_ready boolean"
)


def maintain_features(
    reports: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """After each micro-batch, publish lags and rolling means for series whose lookback window changed.

    Spark's state store holds the latest twelve observations per series. Observations can be restated but
    never deleted, so one that has left the window is never needed again.
    """
    updated_features = (
        observed(reports)
        .select(
            *SERIES_KEY,
            unix_date("yyyy_mm").alias("day"),
            "report_id",
            "monthly_actual",
        )
        .fillna({"report_id": _MIN_REPORT_ID})
        .withColumn("state_key", pmod(xxhash64(*SERIES_KEY), _NUM_STATE_KEYS))
        .groupBy("state_key")
        .applyInPandasWithState(
            _update_series_state,
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("next_month", add_months(date_from_unix_date("latest_day"), 1))
        .withColumns(
            next_step_features("actuals") | {"is_ready": size("actuals") == LOOKBACK}
        )
        .drop("latest_day", "actuals")
    )
    table = _table(reports.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize a replayed batch even if it was already written, because evaluating it commits its state.
        table.add(batch_id, materialize(batch_df), lambda _, arrivals: arrivals)

    return start(updated_features, path, write_batch, every, "update")


def read_current_features(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, path).read()


def _update_series_state(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep the latest report per series and lookback month. Yield the actuals of changed series, newest first."""
    entries = zip(*state.get) if state.exists else ()
    previous_windows = {
        (agency, indicator): list(zip(*arrays))
        for agency, indicator, *arrays in entries
    }
    windows = dict(previous_windows)
    for pdf in arrivals:
        reports_by_series = defaultdict(list)
        for agency, indicator, day, report_id, actual in zip(
            *(pdf[name].tolist() for name in _INPUT_COLS)
        ):
            reports_by_series[agency, indicator].append((day, report_id, actual))
        for series, reports in reports_by_series.items():
            latest_by_month = {
                report[0]: report
                for report in sorted([*windows.get(series, ()), *reports])
            }
            windows[series] = sorted(latest_by_month.values(), reverse=True)[:LOOKBACK]
    changes = [
        (*series, window[0][0], [actual for _, _, actual in window])
        for series, window in windows.items()
        if window != previous_windows.get(series)
    ]
    if changes:
        entries = (
            (*series, *map(list, zip(*window))) for series, window in windows.items()
        )
        state.update(tuple(map(list, zip(*entries))))
        yield pd.DataFrame(changes, columns=[*SERIES_KEY, "latest_day", "actuals"])


def _table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{path}/features",
        _FEATURES_SCHEMA,
        pmod(F.hash(*SERIES_KEY), _NUM_BUCKETS),
        SERIES_KEY,
    )
