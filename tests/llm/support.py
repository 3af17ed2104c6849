"""Test data builders and single-machine helpers for the corpus operator tests."""

import random

import duckdb
from pyspark.sql.functions import lit

from monthwise.llm import specification_sql
from monthwise.llm.frames import BROADCAST_SETTING
from monthwise.operators.ordering import GROUP_LIMIT_SETTING
from monthwise.session import create_small_df
from tests.support import assert_same_rows, run_concurrently

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row_key",
    "size",
    "count",
    "group",
    "component",
    "score",
    "spans",
    "start",
    "target",
    "rate",
    "copies",
    "draw",
    "value",
    "label",
    "features",
    "rule",
    "item_id",
    "tie",
    "row",
    "vector",
    "original",
)


def table(spark, rows, schema):
    """Create a DataFrame from ``rows``, with an extra string column for each conflicting name."""
    return create_small_df(spark, rows, schema).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def prose(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def without_broadcasts(spark):
    """Create a session that forces the large-data code paths: shuffle joins and range-partitioned groups."""
    session = spark.newSession()
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        GROUP_LIMIT_SETTING: "15",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def collect_concurrently(**builders):
    """Build and collect several DataFrames concurrently. Return a function that looks up their rows by name."""
    return run_concurrently(
        **{
            name: lambda build=build: build().collect()
            for name, build in builders.items()
        }
    )


def sorted_row_reprs(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


def reachable_sets(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node in an undirected graph."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def assert_matches_sql_spec(rows, data_dir: str, name: str) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(specification_sql(name)).to_arrow_table().to_pylist()
    assert_same_rows([row.asDict() for row in rows], expected)
