"""Candidate tiling and connected components, shared by both similarity joins.

Each candidate group is hash-partitioned into blocks. A tile is a pair of blocks, so each pair of
members is compared in exactly one tile and no task holds more than two blocks, regardless of group
size. Connected components are then computed from the resulting edges using only joins and aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from monthwise.llm.frames import MaterializedTable

TILE_KEYS = ["group", "low_block", "high_block"]


def assign_block(num_blocks: Column, salt: int = 0) -> Column:
    """Hash each ``key`` to a block from 0 to ``num_blocks`` - 1 within its ``group``."""
    return pmod(xxhash64("group", "key", lit(salt)), num_blocks)


def replicate_to_tiles(
    df: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with the group's first ``num_partner_blocks`` blocks."""
    return (
        df.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``left``/``right`` edges, label each ``key`` with the smallest reachable key as its ``component``.

    The smallest key of each component is omitted from the result. In each iteration, a node takes its
    smallest neighbour as parent. The edge to the parent is redirected to the grandparent, and every other
    edge to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve with each iteration,
    and no step collects a node's adjacency list.
    """
    edges = _edges(edges_df, col("left"), col("right"), lit(True))
    while True:
        parents = MaterializedTable(
            edges.table.groupBy("high").agg(F.min("low").alias("parent"))
        ).join_side
        joined = edges.table.join(parents, "high").join(
            parents.toDF("low", "parent_of_low"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        edges = _edges(
            joined,
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("parent_of_low", "low"),
            ~is_parent_edge | col("parent_of_low").isNotNull(),
        )
        if not edges.flagged:
            return parents.toDF("key", "component")


def with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the smallest ``id`` and the row count of each row's component. Rows with a null key are singletons."""
    labeled = df.join(components, "key", "left").withColumn(
        "component", coalesce("component", "key")
    )
    stats = labeled.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    non_singletons = MaterializedTable(stats.filter(col("component_size") > 1))
    return labeled.join(non_singletons.join_side, "component", "left").withColumns(
        {
            "component_id": coalesce("component_id", "id"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> MaterializedTable:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return MaterializedTable(
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved")),
        col("moved"),
    )
