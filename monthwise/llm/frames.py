"""DataFrame utilities shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    xxhash64,
)

from monthwise.operators.splits import seeded_uniform
from monthwise.session import materialize

BROADCAST_SETTING = "spark.monthwise.llm.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    With Spark's default, each task holds several copies of a large batch, all outside the executor heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a hash key that tolerates null or duplicate ids. Rows share a key only if both id and text match."""
    return xxhash64(col(id_col).cast("long"), sanitize_text(text_col))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


class MaterializedTable:
    """A DataFrame materialized to shared storage, with its total (``rows``) and ``flagged`` row counts."""

    def __init__(self, df: DataFrame, flag_condition: Column | None = None):
        self.table = materialize(df)
        # An Observation would avoid this scan, but after using one, Spark 4.1 cannot send MLlib models to tasks.
        counts = self.table.agg(
            count("*"),
            count_if(lit(False) if flag_condition is None else flag_condition),
        )
        self.rows, self.flagged = counts.first()

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if its row count is within the limit. Rows must be fixed-width.

        Larger tables use a shuffle join. Because the table is materialized, it gets its own exchange, which
        lets adaptive query execution split a skewed key on the other side across multiple tasks.
        """
        return self.broadcast_if_small(self.table)

    def broadcast_if_small(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df`` if this table's row count is within the limit.

        ``df`` must be no larger than this table, such as this table's rows grouped by key.
        """
        max_rows = int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS)
            )
        )
        return broadcast(df) if self.rows <= max_rows else df


def bounded_sample(
    df: DataFrame, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``total_rows`` rows, selected and ordered by a hash of their values.

    A map-side filter first reduces the input to about twice the sample size, so the cost of the final
    sort does not grow with the number of partitions.
    """
    sample_key = seeded_uniform(seed, *df.columns)
    return (
        df.filter(sample_key * total_rows < 2 * sample_size + 100)
        .orderBy(sample_key)
        .limit(sample_size)
    )
