"""Helpers for building small test tables and comparing results."""

import contextlib
import datetime
import math
import os
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from monthwise.operators.ordering import GROUP_LIMIT_SETTING
from monthwise.schemas import TABLE_SCHEMAS

RECEIVED_AT = datetime.datetime(2018, 1, 1, tzinfo=datetime.UTC)
# Treat even small groups as too large for one task, and disable AQE partition coalescing.
HOT_KEY_SETTINGS = {
    GROUP_LIMIT_SETTING: "15",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class FitTracker:
    """Track the MLlib fit count and peak concurrency. After ``limit`` fits, further fits raise ``InterruptedError``."""

    def __init__(self):
        self.count = 0
        self.most_at_once = 0
        self.limit = math.inf
        self._at_once, self._lock = 0, threading.Lock()

    @contextlib.contextmanager
    def running(self):
        with self._lock:
            if self.count >= self.limit:
                raise InterruptedError
            self.count, self._at_once = self.count + 1, self._at_once + 1
            self.most_at_once = max(self.most_at_once, self._at_once)
        try:
            yield
        finally:
            with self._lock:
                self._at_once -= 1

    def restart(self) -> None:
        self.count, self.limit = 0, math.inf


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_concurrently(**jobs):
    """Run jobs concurrently, since a single job leaves most cores idle. Return a function to get results by name."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return lambda name: futures[name].result()


def month(index: int) -> datetime.date:
    """Return the first day of the month ``index`` months after January 2011."""
    return datetime.date(2011 + index // 12, index % 12 + 1, 1)


def report(
    report_id, index, actual, agency="North", indicator="Trips", **overrides
) -> dict:
    return {
        "report_id": report_id,
        "agency_name": agency,
        "indicator_name": indicator,
        "yyyy_mm": None if index is None else month(index),
        "monthly_actual": actual,
        "received_at": RECEIVED_AT + datetime.timedelta(seconds=report_id),
        **overrides,
    }


def make_reports(**series) -> list[dict]:
    """Build one report per indicator and month from lists of actuals, skipping months whose value is None."""
    records = [
        (i, value, name)
        for name, values in series.items()
        for i, value in enumerate(values)
        if value is not None
    ]
    return [
        report(report_id, i, float(value), indicator=name)
        for report_id, (i, value, name) in enumerate(records)
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_input_df(spark, name: str, rows):
    """Create a DataFrame for the named input table from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def is_finite_number(value) -> bool:
    return value is not None and math.isfinite(value)


def assert_same_rows(
    actual: list[dict], expected: list[dict], rel_tol=1e-7, abs_tol=1e-6
) -> None:
    """Assert that rows match within floating-point tolerance. Row order is ignored, but column order must match."""

    def sort_key(row):
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_cols
        ]
        return exact_values, [
            f"{row[name] + 0.0:.4e}" if row[name] is not None else ""
            for name in float_cols
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, int | float):
            return math.isclose(left, right, rel_tol=rel_tol, abs_tol=abs_tol) or (
                left != left and right != right
            )
        return left == right

    assert len(actual) == len(expected)
    float_cols = sorted(
        {
            name
            for row in (*actual, *expected)
            for name, value in row.items()
            if isinstance(value, float)
        }
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextlib.contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
