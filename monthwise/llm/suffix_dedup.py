"""Exact substring deduplication, using a suffix array sorted only up to the minimum match length.

A *window* is a suffix truncated to that length. Suffixes are ordered by a most-significant-digit radix
sort down to that depth. Those still tied at the end are exactly the duplicate windows.

The array is built in buckets, as in k-mer counters (Kokot, Długosz and Deorowicz, 2017). A window's
bucket is keyed by its *anchor*: the substring that starts at its minimizer (Roberts et al., 2004).
Equal windows have equal anchors, so duplicates always share a bucket. Adjacent windows usually share an
anchor too, so they are shuffled together as one *segment* of text. A bucket whose anchor occurs only once
has no duplicates and is skipped. Hashes only assign buckets; windows are compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from monthwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import (
    MaterializedTable,
    temp_column_name,
    configure_arrow_batch_size,
)
from monthwise.operators.joins import skew_aware_join
from monthwise.session import materialize, get_task_count

_DIGIT_BYTES = 8
_WINDOWS_PER_ROW = 1 << 18
_SLICE_BYTES = 1 << 17
_SEGMENTS_PER_BATCH = 2048
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PLACE_MASK = np.uint64(0xFFFFFFFF)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in duplicate 200-byte passages, and hash the remaining bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        SuffixDeduplicator(window=200)
        .cut(documents)
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length("kept")).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


@dataclass(frozen=True)
class SuffixDeduplicator:
    """Removes every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text, so no tie-breaking is
    needed. Matches never span two texts. Null texts are treated as empty, and texts shorter than a window are
    unchanged. Duplicate rows match each other. Ids may be null, other columns are ignored, and an empty table
    yields an empty result. Very long texts are searched in full, in overlapping chunks of bounded size.

    Identical segments are sorted only once. A bucket with more than ``bucket_pieces`` distinct segments
    is repartitioned using longer anchors, which bounds task size without changing the result.
    """

    window: int = 200
    id_col: str = "doc_id"
    text_col: str = "text"
    bucket_pieces: int = 4096

    def __post_init__(self):
        if self.window < 1 or self.bucket_pieces < 1:
            raise ValueError("window and bucket_pieces must be positive.")

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: its id, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

        Spans are maximal and sorted. Their ``start`` and ``end`` are byte offsets, with ``end`` exclusive.
        """
        df, data, spans = self._with_spans(docs)
        return df.select(
            self.id_col,
            octet_length(data).cast("long").alias("n_bytes"),
            spans.alias("spans"),
            array_join(_slice_outside_spans(data, spans), "")
            .cast("binary")
            .alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from the texts in ``docs``, along with any character split by a span boundary."""

        def trim_partial_chars(part: Column) -> Column:
            return coalesce(
                try_validate_utf8(part), btrim(make_valid_utf8(part), lit("�"))
            )

        df, data, spans = self._with_spans(docs)
        deduplicated = array_join(
            transform(_slice_outside_spans(data, spans), trim_partial_chars), ""
        )
        text = when(F.size(spans) > 0, deduplicated).otherwise(col(self.text_col))
        return df.withColumn(self.text_col, text).drop(*df.columns[len(docs.columns) :])

    def _with_spans(self, docs: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Return ``docs`` with temporary columns added, plus the columns holding each row's bytes and spans."""
        configure_arrow_batch_size(docs.sparkSession)
        data_col = temp_column_name()
        key_col = temp_column_name()
        spans_col = temp_column_name()
        encoded = coalesce(col(self.text_col).cast("string"), lit("")).cast("binary")
        df = docs.withColumn(data_col, encoded).withColumn(key_col, xxhash64(data_col))
        duplicates = MaterializedTable(
            _merge_spans(
                self._repeats(
                    df.select(col(key_col).alias("key"), col(data_col).alias("text"))
                )
            )
        )
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        spans_by_text = duplicates.table.groupBy(col("key").alias(key_col)).agg(
            sorted_spans.alias(spans_col)
        )
        joined = skew_aware_join(
            df, duplicates.broadcast_if_small(spans_by_text), [key_col], "left"
        )
        empty_spans = array().cast(spans_by_text.schema[spans_col].dataType)
        return (
            joined.withColumn(spans_col, coalesce(spans_col, empty_spans)),
            col(data_col),
            col(spans_col),
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the byte spans covered by duplicate windows, as the text's ``key``, ``start`` and ``end``."""
        slack, results = self.window * 3 // 5, []
        chunks = self._where_anchors_repeat(texts, self.window - slack)
        while True:
            schema = "key long, start long, bucket long, text binary"
            segments = chunks.mapInArrow(
                partial(self._pieces, self.window - slack), schema
            )
            segments = materialize(segments.withColumn("digest", xxhash64("text")))
            is_oversized = (col("pieces") > self.bucket_pieces) & lit(slack > 0)
            bucket_sizes = materialize(
                segments.groupBy("bucket").agg(count_distinct("digest").alias("pieces"))
            )
            num_segments, num_oversized = bucket_sizes.agg(
                F.sum("pieces"), count_if(is_oversized)
            ).first()
            if not num_oversized:
                return reduce(
                    DataFrame.union,
                    [*results, self._sort_buckets(segments, num_segments or 0)],
                )
            oversized = MaterializedTable(
                bucket_sizes.filter(is_oversized).select("bucket")
            ).join_side
            results.append(
                self._sort_buckets(
                    segments.join(oversized, "bucket", "left_anti"), num_segments
                )
            )
            chunks = segments.join(oversized, "bucket", "left_semi").select(
                "key", "start", "text"
            )
            slack = slack // 4

    def _where_anchors_repeat(self, texts: DataFrame, anchor_size: int) -> DataFrame:
        """Return the text chunks covering all windows whose anchor occurs more than once."""
        chunks = self._rows(
            texts.withColumns(
                {"start": lit(0), "end": octet_length("text") - self.window + 1}
            )
        )
        schema = "key long, start long, windows int, bucket long, anchors int"
        runs = materialize(
            chunks.mapInArrow(partial(self._survey, anchor_size), schema)
        )
        candidate_buckets = (
            runs.groupBy("bucket")
            .agg(F.sum("anchors").alias("anchors"))
            .filter(col("anchors") > 1)
        )
        candidate_runs = runs.join(
            materialize(candidate_buckets.select("bucket")), "bucket", "left_semi"
        )
        spans = MaterializedTable(
            _merge_spans(
                candidate_runs.withColumn("end", col("start") + col("windows"))
            )
        )
        return self._rows(texts.join(spans.join_side, "key"))

    def _rows(self, spans: DataFrame) -> DataFrame:
        """Split each ``text``'s windows from ``start`` to ``end`` into bounded chunks, one row of bytes per chunk."""
        chunk_start, end = col("first"), col("end")
        chunk_starts = explode(
            sequence(col("start").cast("long"), end - 1, lit(_WINDOWS_PER_ROW))
        )
        size = least(end - chunk_start, lit(_WINDOWS_PER_ROW)) + self.window - 1
        chunk_text = substring("text", (chunk_start + 1).cast("int"), size.cast("int"))
        chunks = spans.filter(col("start") < end).withColumn("first", chunk_starts)
        return chunks.select(
            "key", chunk_start.alias("start"), chunk_text.alias("text")
        )

    def _survey(
        self, anchor_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            runs = _Runs.of(batch, self.window, anchor_size)
            columns = (
                runs.key,
                runs.start,
                runs.windows.astype(np.int32),
                runs.bucket,
                runs.anchors.astype(np.int32),
            )
            yield pa.record_batch(
                list(columns), ["key", "start", "windows", "bucket", "anchors"]
            )

    def _pieces(
        self, anchor_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            runs, (data, _) = _Runs.of(
                batch, self.window, anchor_size
            ), strings_to_buffers(batch["text"])
            for start in range(0, len(runs.key), _SEGMENTS_PER_BATCH):
                run_slice = slice(start, start + _SEGMENTS_PER_BATCH)
                sizes = runs.windows[run_slice] + self.window - 1
                buffers = map(
                    pa.py_buffer,
                    (
                        lengths_to_offsets(sizes).astype(np.int32),
                        data[concat_ranges(runs.place[run_slice], sizes)],
                    ),
                )
                text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])
                columns = (
                    runs.key[run_slice],
                    runs.start[run_slice],
                    runs.bucket[run_slice],
                    text,
                )
                yield pa.record_batch(list(columns), ["key", "start", "bucket", "text"])

    def _sort_buckets(self, segments: DataFrame, num_segments: int) -> DataFrame:
        """Suffix-sort batches of buckets and join the duplicate spans back to every occurrence of each segment.

        ``num_segments`` is the approximate number of distinct segments, and determines the number of batches.
        """
        batch_id = pmod(
            xxhash64("bucket"), lit(1 + num_segments // _SEGMENTS_PER_BATCH)
        )
        duplicates = (
            segments.groupBy("bucket", "text")
            .agg(count("*").alias("copies"))
            .withColumn("lot", batch_id)
            .repartition(get_task_count(segments.sparkSession), "lot")
            .withColumn("digest", xxhash64("text"))
            .groupBy("lot")
            .applyInArrow(
                lambda table: self._repeated_parts(table),
                "bucket long, digest long, low long, high long",
            )
        )
        bounds = (col("start") + col("low")).alias("start"), (
            col("start") + col("high")
        ).alias("end")
        return segments.join(materialize(duplicates), ["bucket", "digest"]).select(
            "key", *bounds
        )

    def _repeated_parts(self, segments: pa.Table) -> pa.Table:
        """Return each segment's byte span from its first duplicate window to its last.

        One span is enough because all windows of a segment overlap.
        """
        data, offsets = strings_to_buffers(segments["text"].combine_chunks())
        num_windows = np.diff(offsets) - self.window + 1
        starts = concat_ranges(offsets[:-1], num_windows)
        segment_ids = np.repeat(np.arange(len(num_windows)), num_windows)
        order, groups = sort_suffixes(data, starts, self.window)
        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = (
            np.bincount(groups, segments["copies"].to_numpy()[segment_ids[order]]) > 1
        )[groups]
        segment_ids = segment_ids[is_duplicate]
        positions = starts[is_duplicate] - offsets[segment_ids]
        is_first = np.diff(segment_ids, prepend=-1) != 0
        is_last = np.diff(segment_ids, append=-1) != 0
        join_keys = segments.select(["bucket", "digest"]).take(segment_ids[is_first])
        bounds = positions[is_first], positions[is_last] + self.window
        return pa.table(
            [*join_keys.columns, *bounds], ["bucket", "digest", "low", "high"]
        )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the suffix indices in sorted order, and for each a group id shared by equal prefixes. Each pass
    reads the next digit of the suffixes that are still tied, and splits the groups in which it differs.
    """
    digits_at = _sliding_uint64(data, ">u8")
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    is_group_start = np.zeros(len(starts) + 1, bool)
    is_group_start[[0, -1]] = True
    for offset in range(0, depth, _DIGIT_BYTES):
        tied = tied[~(is_group_start[tied] & is_group_start[tied + 1])]
        if not len(tied):
            break
        digits = digits_at[starts[order[tied]] + offset] >> np.uint64(
            8 * max(0, offset + _DIGIT_BYTES - depth)
        )
        groups = np.cumsum(is_group_start[tied])
        needs_split = np.zeros(groups[-1] + 1, bool)
        needs_split[
            groups[1:][(digits[1:] != digits[:-1]) & (groups[1:] == groups[:-1])]
        ] = True
        to_sort = np.flatnonzero(needs_split[groups])
        by_digit = to_sort[np.lexsort([digits[to_sort], groups[to_sort]])]
        order[tied[to_sort]] = order[tied[by_digit]]
        is_group_start[
            tied[to_sort[1:]][digits[by_digit[1:]] != digits[by_digit[:-1]]]
        ] = True
    return order, np.cumsum(is_group_start[:-1]) - 1


class _Runs(NamedTuple):
    """Runs of consecutive windows in the same bucket. A run's ``windows`` count is capped at the window size.

    ``start`` is a run's offset in its text and ``place`` is its offset in the batch buffer.
    In periodic text, a run can have several ``anchors``.
    """

    key: np.ndarray
    start: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, window_size: int, anchor_size: int) -> "_Runs":
        """Build runs from rows of ``key``, ``start`` and a ``text`` that is at least one window long."""
        data, offsets = strings_to_buffers(batch["text"])
        words = _sliding_uint64(data, "<u8")
        last_window_starts = offsets[1:] - window_size
        minimizers = _minimizers(words, window_size, anchor_size)
        is_first = np.append(True, minimizers[1:] != minimizers[:-1])
        is_first[offsets[:-1]] = True
        positions = np.flatnonzero(is_first)
        rows = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions <= last_window_starts[rows]
        positions = positions[in_bounds]
        rows = rows[in_bounds]

        anchor_starts = (minimizers[positions] & _PLACE_MASK).astype(np.int64)
        buckets = np.zeros(len(positions), np.uint64)
        for offset in range(0, anchor_size, 8):
            digits = _keep_leading_bytes(
                words[anchor_starts + offset], anchor_size - offset
            )
            buckets = (buckets ^ (buckets >> np.uint64(29)) ^ digits) * _MIXER
        boundaries = np.flatnonzero(
            np.append(True, (buckets[1:] != buckets[:-1]) | (rows[1:] != rows[:-1]))
        )
        ends = np.minimum(
            np.append(positions[boundaries[1:]], len(data)),
            last_window_starts[rows[boundaries]] + 1,
        )
        run_counts = -((positions[boundaries] - ends) // window_size)

        indices = np.repeat(boundaries, run_counts)
        run_starts = positions[indices] + window_size * concat_ranges(
            0 * run_counts, run_counts
        )
        rows = rows[indices]
        return cls(
            batch["key"].to_numpy()[rows],
            batch["start"].to_numpy()[rows] + run_starts - offsets[rows],
            run_starts,
            np.minimum(np.repeat(ends, run_counts) - run_starts, window_size),
            buckets[indices].view(np.int64),
            np.repeat(np.diff(boundaries, append=len(positions)), run_counts),
        )


def _minimizers(words: np.ndarray, window_size: int, anchor_size: int) -> np.ndarray:
    """Return each window's minimum hash over its candidate anchor starts, with its first position in the low bits."""
    num_anchors = len(words) - anchor_size + 1
    anchors_per_window = window_size - anchor_size + 1
    covered = 1
    min_hashes = _keep_leading_bytes(
        words[:num_anchors], anchor_size
    ) * _MIXER & ~_PLACE_MASK | np.arange(num_anchors, dtype=np.uint64)
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight bytes starting at each offset as one integer, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _keep_leading_bytes(words: np.ndarray, num_bytes: int) -> np.ndarray:
    return words if num_bytes >= 8 else words & np.uint64((1 << 8 * num_bytes) - 1)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans. Any two must differ in both endpoints or in neither."""
    bounds = (
        sort_array(collect_set(name)).alias(f"{name}s") for name in ("start", "end")
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    merged = (
        spans.groupBy("key")
        .agg(*bounds)
        .select("key", starts.alias("start"), ends.alias("end"))
    )
    return merged.select("key", inline(arrays_zip("start", "end")))


def _slice_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as strings that may begin or end mid-character."""

    def slice_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], octet_length(data))
        return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    return transform(sequence(lit(0), F.size(spans)), slice_gap)
