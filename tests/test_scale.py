"""Test that query plans scale to large inputs."""

import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, sqrt, when, xxhash64

from monthwise import session
from monthwise.operators import ordering, quantiles, shapes, significance
from monthwise.operators.joins import skew_aware_join
from monthwise.plans import (
    exploration,
)
from tests.support import (
    assert_same_rows,
    configured,
    make_input_df,
    physical_plan,
    report,
    collect_rows,
)


def rows_per_task(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def one_hot_key(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("id")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(exploration.seasonal_profile(spark, small_dir))
    assert (
        "EqualTo(indicator_unit,%)" in plan
        and "LessThan(monthly_actual,Infinity)" in plan
    )
    assert (
        "ReadSchema: struct<indicator_unit:string,monthly_actual:double,yyyy_mm:date>"
        in plan
    )


def test_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, one_hot_key, hot_groups
):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, skew_join_settings):
        joined_df = skew_aware_join(
            one_hot_key,
            one_hot_key.groupBy("key").agg(F.max("id").alias("last")),
            ["key"],
        )
        assert max(rows_per_task(joined_df.filter(col("id") <= col("last")))) < 10_000


def test_row_numbering_distributes_hot_key_across_partitions(one_hot_key, hot_groups):
    numbered_df = ordering.with_row_numbers(
        one_hot_key, ["key"], ["id"], "number"
    ).filter((col("key") == -1) & (col("number") > 0))
    assert len(rows_per_task(numbered_df)) > 1
    assert [row.number for row in numbered_df.orderBy("id").collect()] == list(
        range(1, 20_001)
    )


def test_row_numbers_are_unchanged_when_hot_key_count_exceeds_limit(
    spark, hot_groups, monkeypatch
):
    df = spark.range(400).select(
        when(col("id") >= 40, sqrt("id").cast("int")).alias("key"), "id"
    )
    baseline = sorted(
        ordering.with_row_numbers(df, ["key"], ["id"], "number")
        .select("id", "number")
        .collect()
    )
    monkeypatch.setattr(ordering, "_MAX_LISTED_KEYS", 2)
    assert (
        sorted(
            ordering.with_row_numbers(df, ["key"], ["id"], "number")
            .select("id", "number")
            .collect()
        )
        == baseline
    )
    assert [row_number for _, row_number in baseline[38:42]] == [39, 40, 1, 2]


def test_top_per_group_applies_limit_before_shuffle(one_hot_key):
    plan = physical_plan(
        ordering.top_per_group(one_hot_key, ["key"], ["id"], 24, "rank")
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_binned_density_matches_exact_kde(spark):
    values = np.random.default_rng(0).lognormal(size=3000)
    df = spark.createDataFrame(
        [("all", value) for value in values.tolist()], "key string, value double"
    )
    density_df = shapes.density(df, ["key"], 40)
    assert not re.search(
        r"HashAggregate\(keys=\[[^\]]*value#", physical_plan(density_df)
    )
    for point in density_df.collect():
        kernels = np.exp(-(((point.grid_x - values) / point.bandwidth) ** 2) / 2)
        expected = kernels.mean() / (point.bandwidth * np.sqrt(2 * np.pi))
        assert point.density == pytest.approx(
            expected if expected >= 1e-12 else 0, rel=1e-11, abs=0
        )


def test_exact_medians_avoid_percentile_aggregate_for_small_and_large_groups(
    spark, hot_groups
):
    groups = {
        "few": [3.0, -1.0, 0.0, 8.0],
        "signs": np.sinh(np.arange(-20, 26)),
        "close": 1e9 + np.arange(40) / 7,
    }
    rows = [
        (name, float(value), None)
        for name, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(rows, "key string, x double, y double")
    medians_df = quantiles.exact_medians(df, ["key"], {"x": "x", "y": "y"})
    assert "percentile" not in physical_plan(medians_df)
    expected = [
        (name, pytest.approx(np.median(values), rel=1e-14), None)
        for name, values in sorted(groups.items())
    ]
    assert [tuple(row) for row in medians_df.orderBy("key").collect()] == expected


def test_distributed_seasonality_matches_single_task_result(spark):
    # The first series has only one observation for some calendar months, and both series have ties.
    reports = [report(n, n, float(n * n % 7)) for n in range(19)]
    reports += [
        report(19 + n, n, float(n % 12 // 2 + n % 5), indicator="Fares")
        for n in range(60)
    ]
    df = make_input_df(spark, "kpi_reports", reports)
    single_task_rows = collect_rows(significance.seasonality_test(df))
    with configured(spark, {ordering.GROUP_LIMIT_SETTING: "10"}):
        assert_same_rows(
            collect_rows(significance.seasonality_test(df)), single_task_rows
        )
    assert sorted((row["n"], row["h"] > 0) for row in single_task_rows) == [
        (14, True),
        (60, True),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {session.CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in session.materialize(spark.range(3)).inputFiles()
            )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(mock_spark)
