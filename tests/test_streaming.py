"""Test that streaming results match batch results with out-of-order data, restarts and replayed micro-batches."""

import random
import re
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from monthwise.schemas import MEASURE_COLS, TABLE_SCHEMAS
from monthwise.session import create_small_df
from monthwise.streaming import errors, features, panel, tables
from monthwise.streaming.tables import PartitionedTable
from tests import brute_force
from tests.brute_force import SERIES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_concurrently,
    group_rows,
    is_finite_number,
    month,
    physical_plan,
    read_rows,
)

PANEL_KEY = (*SERIES, "yyyy_mm")


@pytest.fixture
def interrupted_run(spark, awkward_dir, tmp_path):
    """Run a stream over shuffled input, simulate a crash before the second micro-batch commits, and restart it."""

    def run(start_query, *table_names):
        rows_by_table = {table: read_rows(awkward_dir, table) for table in table_names}
        path = tmp_path / "first"
        for parts in ((0, 1), (2, 3)):
            for table in table_names:
                (tmp_path / table).mkdir(exist_ok=True)
                shuffled = random.Random(0).sample(
                    rows_by_table[table], len(rows_by_table[table])
                )
                for part in parts:
                    pq.write_table(
                        make_arrow_table(table, shuffled[part::4]),
                        tmp_path / table / f"{part}.parquet",
                    )
            streams = [
                spark.readStream.schema(TABLE_SCHEMAS[table])
                .option("maxFilesPerTrigger", 1)
                .parquet(str(tmp_path / table))
                for table in table_names
            ]
            start_query(*streams, str(path)).awaitTermination()
            if parts == (0, 1):
                path = shutil.copytree(
                    path, tmp_path / "resumed", ignore=ignore_last_commit
                )
        return str(path)

    def ignore_last_commit(directory, names):
        return ["1", ".1.crc"] if directory.endswith("commits") else []

    return run


def test_panel_keeps_latest_report_per_key(spark, awkward_dir, interrupted_run):
    path = interrupted_run(
        lambda reports_df, output_dir: panel.maintain_panel(
            reports_df, output_dir, max_runs=2
        ),
        "kpi_reports",
    )
    expected, expected_quarantined = [], []
    for key, rows in group_rows(
        read_rows(awkward_dir, "kpi_reports"), *PANEL_KEY
    ).items():
        latest = max(rows, key=lambda row: row["report_id"])
        measures = {
            name: latest[name] if is_finite_number(latest[name]) else None
            for name in MEASURE_COLS
        }
        if None in key:
            expected_quarantined += rows
        else:
            metadata = {
                name: latest[name] for name in (*PANEL_KEY, "report_id", "received_at")
            }
            expected.append({**metadata, **measures, "versions": len(rows)})
    assert_same_rows(
        panel.read_current_panel(spark, path).toArrow().to_pylist(), expected
    )
    assert_same_rows(
        panel.read_quarantined_reports(spark, path).toArrow().to_pylist(),
        expected_quarantined,
    )


def test_monthly_volume_counts_every_report_once(spark, awkward_dir, interrupted_run):
    path = interrupted_run(panel.maintain_monthly_volume, "kpi_reports")
    expected = [
        {
            "yyyy_mm": report_month,
            "reports": len(rows),
            "missing_actuals": sum(
                not is_finite_number(row["monthly_actual"]) for row in rows
            ),
            "unset_targets": sum(
                not row["monthly_target"]
                or row["monthly_target"] != row["monthly_target"]
                for row in rows
            ),
            "last_received_at": max(row["received_at"] for row in rows),
        }
        for (report_month,), rows in group_rows(
            read_rows(awkward_dir, "kpi_reports"), "yyyy_mm"
        ).items()
        if report_month
    ]
    assert_same_rows(
        panel.read_current_monthly_volume(spark, path).toArrow().to_pylist(), expected
    )


def test_features_reflect_late_and_restated_reports(
    spark, awkward_dir, interrupted_run
):
    path = interrupted_run(features.maintain_features, "kpi_reports")
    expected = []
    for key, actuals in brute_force.load_histories(awkward_dir).items():
        y, last_month = list(actuals.values()), max(actuals)
        lags = {f"m_act_lag{k}": y[-k] if len(y) >= k else None for k in (1, 3, 12)}
        means = {
            f"m_act_roll{k}": np.mean(y[-k:]) if len(y) >= k else None
            for k in (3, 6, 12)
        }
        next_month = month((last_month.year - 2011) * 12 + last_month.month)
        expected.append(
            {
                **dict(zip(SERIES, key)),
                "next_month": next_month,
                **lags,
                **means,
                "is_ready": len(y) >= 12,
            }
        )
    assert_same_rows(
        features.read_current_features(spark, path).toArrow().to_pylist(), expected
    )


def test_state_store_tracks_each_series_and_ignores_stale_reports(spark, tmp_path):
    schema = "agency_name string, indicator_name string, yyyy_mm date, report_id long, monthly_actual double"
    landing_dir = str(tmp_path / "landing")
    path = str(tmp_path / "stream")
    first_batch = [
        ("Bus", name, month(n), 100 + n, float(n))
        for name in ("Riders", "Trips")
        for n in range(14)
    ]
    stale_rows = [
        ("Bus", "Riders", month(0), 200, -1.0),
        ("Bus", "Riders", month(13), 1, -1.0),
    ]
    restated_row = ("Bus", "Trips", month(13), 200, 50.0)
    for rows, expected_updates in ((first_batch, 2), ([*stale_rows, restated_row], 1)):
        create_small_df(spark, rows, schema).write.mode("append").parquet(landing_dir)
        query = features.maintain_features(
            spark.readStream.schema(schema).parquet(landing_dir), path
        )
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (
            2,
            expected_updates,
        )
    features_df = features.read_current_features(spark, path).select(
        "indicator_name", "m_act_lag1", "m_act_lag12"
    )
    assert sorted(features_df.collect()) == [
        ("Riders", 13.0, 2.0),
        ("Trips", 50.0, 2.0),
    ]


def test_series_share_state_keys_without_affecting_each_other(spark, tmp_path):
    schema = "agency_name string, indicator_name string, yyyy_mm date, report_id long, monthly_actual double"
    landing_dir = str(tmp_path / "landing")
    path = str(tmp_path / "stream")
    series_ids = range(10_000)
    first_batch = [("Bus", f"Line {n}", month(0), n, float(n)) for n in series_ids]
    second_batch = [
        ("Bus", f"Line {n}", month(1), 2**40 + n, n + 0.5) for n in series_ids[::7]
    ]
    for rows in (first_batch, second_batch):
        create_small_df(spark, rows, schema).write.mode("append").parquet(landing_dir)
        query = features.maintain_features(
            spark.readStream.schema(schema).parquet(landing_dir), path
        )
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal < len(series_ids) / 2
    features_df = features.read_current_features(spark, path).select(
        "indicator_name", "m_act_lag1"
    )
    assert sorted(features_df.collect()) == sorted(
        {row[1]: row[4] for row in (*first_batch, *second_batch)}.items()
    )


def test_each_forecast_actual_pair_is_emitted_once(spark, awkward_dir, interrupted_run):
    path = interrupted_run(
        errors.match_forecast_errors, "kpi_reports", "forecast_points"
    )
    reports_by_key = group_rows(
        (
            row
            for row in read_rows(awkward_dir, "kpi_reports")
            if is_finite_number(row["monthly_actual"])
        ),
        *PANEL_KEY,
    )
    expected = []
    for point in read_rows(awkward_dir, "forecast_points"):
        for report in (
            reports_by_key[tuple(map(point.get, PANEL_KEY))]
            if is_finite_number(point["prediction"])
            else []
        ):
            actual = report["monthly_actual"]
            lower = point["lower_bound"]
            upper = point["upper_bound"]
            has_band = is_finite_number(lower) and is_finite_number(upper)
            band_state = (
                "no band"
                if not has_band
                else (
                    "below"
                    if actual < lower
                    else "above" if actual > upper else "inside"
                )
            )
            pair = {
                "point_id": point["point_id"],
                "report_id": report["report_id"],
                "model_name": point["model_name"],
            }
            expected.append(
                {
                    **pair,
                    "step": point["step"],
                    "residual": actual - point["prediction"],
                    "band_state": band_state,
                }
            )
    assert_same_rows(
        errors.read_forecast_errors(spark, path).toArrow().to_pylist(), expected
    )


def test_input_file_count_per_batch_stays_bounded(spark, tmp_path):
    batches = [[(batch_id % 6, batch_id)] for batch_id in range(50)]

    def write_batches(key_cols):
        schema, file_counts = "key int, value int", []
        table = PartitionedTable(
            spark,
            str(tmp_path / f"{len(key_cols)}"),
            schema,
            col("key") % 2,
            key_cols,
            max_runs=3,
        )

        def record_file_count(existing_df, incoming_df):
            file_counts.append(len(existing_df.inputFiles()))
            return incoming_df

        for batch_id, rows in enumerate(batches):
            table.add(batch_id, create_small_df(spark, rows, schema), record_file_count)
        return file_counts, sorted(table.read().collect())

    get_result = run_concurrently(
        appended=lambda: write_batches([]), keyed=lambda: write_batches(["key"])
    )
    for name, expected_batches in (("appended", batches), ("keyed", batches[-6:])):
        file_counts, rows = get_result(name)
        assert max(file_counts) == 3 and rows == sorted(
            row for (row,) in expected_batches
        )


def test_base_files_are_compacted_only_when_deltas_exceed_base_size(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "key long, value int", lit(0), ["key"], 3
    )
    base_is_live = []
    for batch_id, num_rows in enumerate([20_000, *[2] * 6, 30_000, 2, 2]):
        batch_df = spark.range(num_rows).select(
            xxhash64("id").alias("key"), lit(batch_id).alias("value")
        )
        table.add(batch_id, batch_df, lambda _, incoming_df: incoming_df)
        base_is_live.append(
            any("/batch0/" in file_path for file_path in table.read().inputFiles())
        )
    assert all(base_is_live[:8]) and not base_is_live[-1]
    assert dict(table.read().groupBy("value").count().collect()) == {7: 29_998, 9: 2}


def test_upsert_shuffles_once_and_writes_only_incoming_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_ROWS_PER_SLICE", 20)
    table = PartitionedTable(
        spark, str(tmp_path), "key long, value long", lit(0), ["key"]
    )
    commit_stats = []
    original_commit = PartitionedTable._commit

    def commit_spy(self, batch_id, rows, *args, is_placed):
        commit_stats.append(
            (len(re.findall(r"\bExchange", physical_plan(rows))), is_placed)
        )
        original_commit(self, batch_id, rows, *args, is_placed)

    monkeypatch.setattr(PartitionedTable, "_commit", commit_spy)
    for batch_id, num_rows in ((0, 100), (1, 10), (1, 10), (2, 3)):
        batch_df = spark.range(num_rows).select(
            col("id").alias("key"), lit(batch_id).cast("long").alias("value")
        )
        table.upsert(batch_id, batch_df, [F.max("value").alias("value")])
    assert commit_stats == [(1, True)] * 3
    assert dict(table.read().groupBy("value").count().collect()) == {0: 90, 1: 7, 2: 3}
    assert spark.read.parquet(*table.read().inputFiles()).count() == 113


def test_forecast_matching_uses_one_join_per_batch(interrupted_run, monkeypatch):
    original_append = tables.BatchTable.append
    join_counts = []

    def append_spy(table, batch_id, rows):
        if table.path.endswith("/pairs"):
            join_counts.append(physical_plan(rows).count("Join"))
        original_append(table, batch_id, rows)

    monkeypatch.setattr(tables.BatchTable, "append", append_spy)
    interrupted_run(errors.match_forecast_errors, "kpi_reports", "forecast_points")
    assert set(join_counts) == {1}
