"""File stream helpers and Parquet tables with exactly-once micro-batch writes.

Reports can arrive arbitrarily late, so a watermark cannot be used to evict state. State is
kept in partitioned tables instead, where a batch reads only the affected partitions and
joins can split skewed keys.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, month, pmod, year
from pyspark.sql.streaming import StreamingQuery

from monthwise.operators.ordering import latest_per_group
from monthwise.session import create_small_df
from monthwise.sources.storage import (
    current_version_path,
    next_version_path,
    list_dir_numbers,
    size_in_bytes,
)

MAX_RUNS = 8
_ROWS_PER_SLICE = 250_000


def start(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. If it is unset, the query processes the available files and stops.
    The checkpoint is stored with the output, so batch IDs stay consistent with the stored batches.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def month_partition() -> Column:
    return year("yyyy_mm") * 100 + month("yyyy_mm")


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one directory per micro-batch. Batch writes are idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs. Batches run sequentially, so only the last can be incomplete."""
        batch_ids = list_dir_numbers(self.spark, self.path, "batch")
        return (
            batch_ids[:-1] if batch_ids and not self.has(batch_ids[-1]) else batch_ids
        )

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id) is not None

    def append(self, batch_id: int, df: DataFrame) -> None:
        if not self.has(batch_id):
            df.write.parquet(
                next_version_path(df.sparkSession, f"{self.path}/batch{batch_id}")
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, batch_id: int) -> str | None:
        path = f"{self.path}/batch{batch_id}"
        return (
            current_version_path(self.spark, path)
            if list_dir_numbers(self.spark, path, "v")
            else None
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A log-structured table where each micro-batch adds one run of rows to every affected ``partition``.

    Once a partition has ``max_runs`` runs, the newest are compacted together with the batch's rows. An older
    run is included only if the newer runs add up to at least its size, so the bulk of a table is rewritten
    only once the changes are as large. A batch therefore reads a bounded number of runs regardless of the
    stream's age, and never rewrites unaffected partitions. The manifest of live runs is written last and
    commits the batch. Batch writes are idempotent.

    If ``keys`` is set, a later row replaces an earlier row with the same key.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column
    keys: Sequence[str] = ()
    max_runs: int = MAX_RUNS

    def read(self) -> DataFrame:
        runs = self._runs_after(max(self._listings.batches(), default=-1))
        return self._current(self._stored(runs, runs)).drop("_batch")

    def add(
        self,
        batch_id: int,
        incoming_df: DataFrame,
        transform: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the matching stored rows and incoming rows, and write the result at most once per batch.

        Stored rows are matched by key, or by partition if the table has no keys.
        """
        if self._listings.has(batch_id):
            return
        runs = self._runs_after(batch_id - 1)
        affected_partitions = [
            part for (part,) in incoming_df.select(self.partition).distinct().collect()
        ]
        existing_df = self._stored(runs, affected_partitions)
        if self.keys:
            existing_df = existing_df.join(incoming_df, list(self.keys), "left_semi")
        output_df = transform(self._current(existing_df).drop("_batch"), incoming_df)
        self._commit(batch_id, output_df, runs, affected_partitions, is_placed=False)

    def upsert(
        self, batch_id: int, incoming_df: DataFrame, merge_aggs: Sequence[Column]
    ) -> None:
        """Insert or replace the row for each incoming key, at most once per batch and with a single shuffle.

        ``merge_aggs`` compute the non-key columns from a key's incoming and stored rows, including superseded
        rows that have not been compacted yet. Columns missing from ``incoming_df`` are null in its rows.
        """
        if self._listings.has(batch_id):
            return
        runs = self._runs_after(batch_id - 1)
        incoming_counts = self._row_counts(incoming_df)
        existing_df = self._stored(runs, incoming_counts)
        existing_counts = self._row_counts(existing_df)
        row_counts = {
            part: count + existing_counts.get(part, 0)
            for part, count in incoming_counts.items()
        }
        merged_df = (
            self._in_slices(
                existing_df.unionByName(incoming_df, allowMissingColumns=True),
                row_counts,
            )
            .groupBy("_slice", *self.keys)
            .agg(*merge_aggs, bool_or(col("_batch").isNull()).alias("_has_arrived"))
            .filter("_has_arrived")
            .select(existing_df.drop("_batch").columns)
        )
        self._commit(batch_id, merged_df, runs, incoming_counts, is_placed=True)

    def _commit(
        self,
        batch_id: int,
        df: DataFrame,
        runs: dict[int, list[str]],
        partitions: Collection[int],
        is_placed: bool,
    ) -> None:
        """Write a batch's run and update the manifest. Rows are shuffled unless already clustered by partition."""
        df = df.withColumn("_batch", lit(batch_id).cast("long"))
        runs_to_compact = {
            part: self._runs_to_merge(part, runs.get(part, [])) for part in partitions
        }
        if any(runs_to_compact.values()):
            df = self._current(
                self._stored(runs_to_compact, partitions).unionByName(df)
            )
            is_placed = False
        df = df.withColumn("_part", self.partition)
        clustered_df = df if is_placed else df.hint("rebalance", "_part")
        output_path = next_version_path(
            clustered_df.sparkSession, f"{self.path}/rows/batch{batch_id}"
        )
        clustered_df.write.partitionBy("_part").parquet(output_path)
        new_run = output_path.removeprefix(self.path)
        runs |= {
            part: [
                *(
                    run
                    for run in runs.get(part, ())
                    if run not in runs_to_compact[part]
                ),
                new_run,
            ]
            for part in partitions
        }
        self._listings.append(
            batch_id,
            create_small_df(self.spark, runs.items(), self._listings.schema).coalesce(
                1
            ),
        )

    @property
    def _listings(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/runs", "part int, runs array<string>"
        )

    def _in_slices(self, df: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
        """Split each table partition by key hash into slices of bounded size, and distribute them across tasks."""
        slice_counts = [
            math.ceil(count / _ROWS_PER_SLICE) for count in row_counts.values()
        ]
        slice_ranges = zip(
            row_counts, slice_counts, accumulate(slice_counts, initial=0)
        )
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(sum(row_counts.values()) / _ROWS_PER_SLICE),
        )
        return (
            df.withColumn("_part", self.partition)
            .join(
                broadcast(
                    create_small_df(
                        self.spark, slice_ranges, "_part int, _slices int, _first int"
                    )
                ),
                "_part",
            )
            .withColumn("_slice", col("_first") + pmod(F.hash(*self.keys), "_slices"))
            .repartitionById(num_tasks, "_slice")
        )

    def _row_counts(self, df: DataFrame) -> dict[int, int]:
        return dict(
            df.select(self.partition.alias("_part")).groupBy("_part").count().collect()
        )

    def _runs_after(self, batch_id: int) -> dict[int, list[str]]:
        return dict(self._listings.read([batch_id]).collect()) if batch_id >= 0 else {}

    def _runs_to_merge(self, part: int, runs: list[str]) -> list[str]:
        if len(runs) < self.max_runs:
            return []
        sizes = [
            size_in_bytes(self.spark, f"{self.path}{run}/_part={part}") for run in runs
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return runs[next(eligible_indices, -1) :]

    def _stored(
        self, runs: Mapping[int, Sequence[str]], partitions: Collection[int]
    ) -> DataFrame:
        paths = [
            f"{self.path}{run}/_part={part}"
            for part in partitions
            for run in runs.get(part, ())
        ]
        schema = f"{self.schema}, _batch long"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        value_cols = [name for name in df.columns if name not in (*self.keys, "_batch")]
        # A key has at most one row per run, so map-side aggregation would spill without reducing the data.
        return latest_per_group(
            df.repartition(*self.keys), self.keys, "_batch", value_cols
        ).select(df.columns)
