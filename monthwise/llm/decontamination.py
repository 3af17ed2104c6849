"""Detect benchmark contamination in documents using approximate string matching.

If a passage of m characters is within k edits of a text span, the two share at least
m + 1 - q * (k + 1) q-grams (Jokinen and Ukkonen, 1991), all on k + 1 adjacent diagonals.
Shared q-grams are therefore counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers,
2006). Items are indexed in full. In bands with enough q-grams, the passage at each item offset is
checked against this bound and aligned if it passes. The filters produce no false negatives.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from monthwise.llm import files
from monthwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import (
    MaterializedTable,
    row_key,
    sanitize_text,
    temp_column_name,
    configure_arrow_batch_size,
)
from monthwise.session import materialize, new_scratch_path
from monthwise.sources import storage

_SPACE = ord(" ")
_HITS_PER_BATCH = 1 << 20
_CHARS_PER_BATCH = 1 << 17
_PASSAGES_PER_BATCH = 4096
_POSITION_BITS = 31
_LEAK_COLUMNS = ["id", "row_key", "item_id", "start", "end", "edits"]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and from how many items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return Decontaminator().report(documents, benchmark)


class _NormalizedTexts(NamedTuple):
    """Concatenated code points of normalized texts, with a mapping back to their original positions."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    def place(self, positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        return self.origins[positions] - self.original_offsets[text_idx]


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents that contain a benchmark passage with an edit rate of at most ``edit_share``.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space before
    comparison. A passage is any substring of an item with at least ``passage_chars`` characters; the
    default is about 13 words. A shorter item counts as one passage with no minimum length, so exclude
    items like "yes" from the benchmark. Only items with no alphanumeric characters never match.

    Null and empty documents are never contaminated, an empty benchmark matches nothing, and empty input
    produces an empty result. Very long texts are searched in full, in bounded batches of shared
    q-grams. Ids may be null or duplicated, and other columns are ignored.

    Documents are searched in a single scan with no shuffle, regardless of benchmark size. Items are
    indexed once into shards of about ``index_chars`` characters, which tasks memory-map from shared
    storage. Each task normalizes ``block_bytes`` of documents and searches them against each shard in turn.
    These two settings bound task memory and never affect the result. If there are multiple shards and the
    storage does not support memory mapping, they are reread for every block, so use larger blocks.
    """

    edit_share: float = 0.1
    q: int = 8
    passage_chars: int = 75
    id_col: str = "doc_id"
    text_col: str = "text"
    index_chars: int = 2_000_000
    block_bytes: int = 2 << 20

    def __post_init__(self):
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        if (
            self.q < 1
            or self.edit_share < 0
            or self.required_grams(lengths, self.q).min() < 1
        ):
            raise ValueError(
                "A match must share a q-gram at every passage length: lower q or the edit share."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.edit_share + 1e-9).astype(np.int64)

    def required_grams(self, lengths: np.ndarray, q: int) -> np.ndarray:
        return lengths + 1 - q * (self.edit_budget(lengths) + 1)

    def gram_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q used to index each item, reduced for short items where edits could alter every q-gram."""
        max_q = lengths // (self.edit_budget(lengths) + 1)
        return np.where(lengths < self.passage_chars, np.minimum(max_q, self.q), self.q)

    def deciding_lengths(self) -> np.ndarray:
        """Return the passage lengths to check. Every match has a matching substring of one of these lengths.

        If a match is at least twice ``passage_chars`` long, one of its halves also matches. A shorter
        match can be truncated as long as its edit budget stays the same.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        return lengths[np.unique(self.edit_budget(lengths), return_index=True)[1]]

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per leaked span: the id, ``item_id``, ``start``, ``end`` and its best match's ``edits``.

        ``benchmark`` must have ``item_id`` and ``text`` columns. Offsets are in code points; ``end`` is exclusive.
        """
        return (
            self._leaks(docs, benchmark)
            .distinct()
            .drop("row_key")
            .withColumnRenamed("id", self.id_col)
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each input row's id, ``contaminated``, ``n_items``, and minimum matched ``item_id`` and ``edits``."""
        matches = (
            self._leaks(docs, benchmark)
            .groupBy("row_key", "item_id")
            .agg(F.min("edits").alias("edits"))
        )
        agg_exprs = (
            count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("edits").alias("edits"),
        )
        contaminated = MaterializedTable(matches.groupBy("row_key").agg(*agg_exprs))
        keyed_docs = docs.select(
            col(self.id_col).cast("long").alias("id"),
            row_key(self.id_col, self.text_col).alias("row_key"),
        )
        return keyed_docs.join(contaminated.join_side, "row_key", "left").select(
            col("id").alias(self.id_col),
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            "edits",
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``docs`` with contaminated rows removed."""
        join_key = row_key(self.id_col, self.text_col)
        temp_col = temp_column_name()
        contaminated = MaterializedTable(
            self._leaks(docs, benchmark)
            .select(col("row_key").alias(temp_col))
            .distinct()
        )
        return docs.join(contaminated.join_side, join_key == col(temp_col), "left_anti")

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)
        search = functools.partial(self._search, self._write_shards(benchmark))
        keyed_docs = docs.select(
            col(self.id_col).cast("long").alias("id"),
            row_key(self.id_col, self.text_col).alias("row_key"),
            sanitize_text(self.text_col).alias("text"),
        )
        return materialize(
            keyed_docs.mapInArrow(
                search, ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
            )
        )

    def _write_shards(self, benchmark: DataFrame) -> list[str]:
        """Index the distinct items into Arrow files on shared storage. Only the URIs are collected to the driver."""
        spark = benchmark.sparkSession
        index_dir = storage.to_qualified_uri(spark, new_scratch_path(spark, "items"))

        def write_shard(shard: pa.Table) -> pa.Table:
            uri = f"{index_dir}/{files.make_part_name()}.arrow"
            index = _QGramIndex.arrays(shard, self)
            with files.open_output_stream(uri) as file, pa.ipc.new_file(
                file, index.schema
            ) as writer:
                writer.write(index)
            return pa.table({"uri": [uri]})

        items = benchmark.select(
            col("item_id").cast("long"), sanitize_text("text").alias("text")
        )
        normalized = materialize(
            items.mapInArrow(
                self._fold_items, "item_id long, text string, q long"
            ).distinct()
        )
        chars_by_q = dict(
            normalized.groupBy("q").agg(F.sum(F.length("text"))).collect()
        )
        shard_counts = lit(
            [
                math.ceil(chars_by_q.get(q, 1) / self.index_chars)
                for q in range(self.q + 1)
            ]
        )
        sharded = normalized.withColumn(
            "shard", pmod(xxhash64("item_id", "text"), shard_counts[col("q")])
        )
        return [
            row.uri
            for row in sharded.groupBy("q", "shard")
            .applyInArrow(write_shard, "uri string")
            .collect()
        ]

    def _fold_items(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        char_map = _build_normalization_table()
        for batch in slice_text_batches(batches):
            normalized = _normalize_texts(batch["text"], char_map)
            texts = [
                normalized.codes[start:end].tobytes().decode("utf-32-le").strip(" ")
                for start, end in itertools.pairwise(normalized.offsets)
            ]
            q_values = self.gram_sizes(np.fromiter(map(len, texts), np.int64))
            items = pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "text": pa.array(texts, pa.string()),
                    "q": q_values,
                }
            )
            yield items.filter(q_values > 0)

    def _search(
        self, shard_uris: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        char_map = _build_normalization_table()

        @functools.lru_cache(maxsize=1)
        def load_index(uri: str) -> _QGramIndex:
            with files.open_mapped(uri) as file:
                return _QGramIndex(pa.ipc.open_file(file).get_batch(0), self)

        for block in _buffer_batches(slice_text_batches(batches), self.block_bytes):
            matches, normalized = defaultdict(list), [
                _normalize_texts(batch["text"], char_map) for batch in block
            ]
            for index in map(load_index, shard_uris):
                for batch_idx, texts in enumerate(normalized):
                    for row_idx, item_idx, *match in index.matches(texts).tolist():
                        matches[
                            batch_idx, row_idx, index.item_ids[item_idx].as_py()
                        ].append(match)
            leaks = [
                (
                    block[batch_idx]["id"][row_idx].as_py(),
                    block[batch_idx]["row_key"][row_idx].as_py(),
                    item_id,
                    *span,
                )
                for (batch_idx, row_idx, item_id), item_matches in matches.items()
                for span in _merge_overlaps(item_matches)
            ]
            if leaks:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*leaks)],
                    _LEAK_COLUMNS,
                )


class _QGramIndex:
    """Inverted index of q-gram positions in the items. Hash collisions add hits but do not affect correctness."""

    def __init__(self, arrays: pa.RecordBatch, settings: Decontaminator):
        """Wrap the output of ``arrays()`` without copying it."""
        self.item_ids = arrays["item_ids"].values
        self._settings = settings
        self._q = arrays["q"][0].as_py()
        (
            self._codes,
            self._offsets,
            self._item_at,
            self._shortest,
            self._required,
            self._firsts,
            self._postings,
        ) = (
            arrays[name].values.to_numpy()
            for name in (
                "codes",
                "offsets",
                "item_at",
                "shortest",
                "required",
                "firsts",
                "postings",
            )
        )
        self._occupied = arrays["occupied"].values.to_numpy().view(bool)
        self._lengths = settings.deciding_lengths()
        self._longest = int(self._lengths[-1])
        self._budgets = settings.edit_budget(np.arange(self._longest + 1))
        # A band spans two adjacent bins of diagonals, so any k + 1 consecutive diagonals fit in one band.
        self._bin_bits = int(self._budgets[-1]).bit_length()
        self._width = 2 << self._bin_bits
        self._reach = ((self._longest >> self._bin_bits) + 5) << self._bin_bits

    @staticmethod
    def arrays(shard: pa.Table, settings: Decontaminator) -> pa.RecordBatch:
        """Build the index for items with the same ``q`` as a single row of flat arrays."""
        items = _normalize_texts(
            shard["text"].combine_chunks(), _build_normalization_table()
        )
        q = shard["q"][0].as_py()
        sizes = np.diff(items.offsets)
        item_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        positions = concat_ranges(items.offsets[:-1], sizes - q + 1)
        num_slots = 1 << min(len(positions).bit_length() + 4, 23)
        slots = _slots(items.codes, q, num_slots)[positions]
        counts = np.bincount(slots, minlength=num_slots)
        pos_in_item = positions - items.offsets[item_at[positions]]
        flat_arrays = {
            "item_ids": shard["item_id"].combine_chunks(),
            "codes": items.codes,
            "offsets": items.offsets,
            "item_at": item_at,
            "shortest": np.minimum(sizes, settings.passage_chars),
            "required": settings.required_grams(
                np.minimum(sizes[:, None], settings.deciding_lengths()), q
            ).min(axis=1),
            "occupied": (counts > 0).view(np.uint8),
            "firsts": lengths_to_offsets(counts).astype(np.int32),
            # The low bits store the q-gram position. Adding a text position to the high bits gives the diagonal.
            "postings": (positions - (pos_in_item << _POSITION_BITS))[
                np.argsort(slots)
            ],
        }
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in flat_arrays.items()
        }
        return pa.record_batch({"q": [q], **columns})

    def matches(self, texts: _NormalizedTexts) -> np.ndarray:
        """Return matches as rows of (text index, item index, start, end, edits)."""
        # Padding stops passages from spanning two texts and bin-aligns each text, so bands do not depend on batching.
        padding = np.arange(len(texts.offsets)) * 2 * self._reach + -texts.offsets % (
            1 << self._bin_bits
        )
        results = [np.empty((0, 5), np.int64)]
        for hits in self._hits(texts, padding):
            item_pos, text_pos, sizes = self._promising_runs(hits)
            text_idx = (
                np.searchsorted(
                    texts.offsets + padding - self._reach, text_pos, "right"
                )
                - 1
            )
            text_pos -= padding[text_idx]
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes) // _CHARS_PER_BATCH)) + 1
            )
            for batch in np.split(np.arange(len(sizes)), split_points):
                results.extend(
                    self._search_runs(
                        texts,
                        text_idx[batch],
                        item_pos[batch],
                        text_pos[batch],
                        sizes[batch],
                    )
                )
        return np.concatenate(results)

    def _hits(
        self, texts: _NormalizedTexts, padding: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield q-gram hits sorted by bin and item position, in batches that overlap by one passage."""
        slots = _slots(texts.codes, self._q, len(self._occupied))
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        positions += np.repeat(
            padding[:-1], np.diff(np.searchsorted(positions, texts.offsets))
        )
        posting_starts = self._firsts[slots]
        counts = self._firsts[slots + 1] - posting_starts
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _HITS_PER_BATCH)) + 1
        for start, end in itertools.pairwise([0, *split_points, len(positions)]):
            batch = slice(start, end + self._reach)
            hits = self._postings[
                concat_ranges(posting_starts[batch], counts[batch])
            ] + np.repeat(positions[batch] << _POSITION_BITS, counts[batch])
            hits &= ~(((1 << self._bin_bits) - 1) << _POSITION_BITS)
            hits.sort()
            yield hits

    def _promising_runs(
        self, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item positions, text positions and sizes of band segments (runs) with enough hits to match."""
        bin_stride = 1 << (_POSITION_BITS + self._bin_bits)
        span = self._longest - self._q
        pos_mask = 2**_POSITION_BITS - 1
        # One of a band's two bins has at least half of the required hits. The first of those hits is the anchor.
        half = (int(self._required.min()) - 1) // 2
        seeds = hits[
            np.flatnonzero(hits[half:] - hits[: max(len(hits) - half, 0)] <= span)
        ]
        prev_bin_hits, same_bin_hits, next_bin_hits = (
            np.searchsorted(hits, seeds + (shift + span), "right")
            - np.searchsorted(hits, seeds + (shift - span))
            for shift in (-bin_stride, 0, bin_stride)
        )
        missing = self._required[self._item_at[seeds & pos_mask]] - same_bin_hits
        anchors = np.sort(
            np.concatenate(
                [
                    seeds[prev_bin_hits >= missing] - bin_stride,
                    seeds[next_bin_hits >= missing],
                ]
            )
        )
        diagonals = anchors >> _POSITION_BITS
        positions = anchors & pos_mask
        item_idx = self._item_at[positions]
        is_run_start = np.ones(len(anchors), bool)
        is_run_start[1:] = (np.diff(anchors) > span) | (np.diff(item_idx) != 0)
        item_start = self._offsets[item_idx[is_run_start]]
        item_end = self._offsets[item_idx[is_run_start] + 1]
        start = np.maximum(positions[is_run_start] - span, item_start)
        end = np.minimum(positions[np.roll(is_run_start, -1)] + self._longest, item_end)
        return start, diagonals[is_run_start] + start - item_start, end - start

    def _search_runs(
        self,
        texts: _NormalizedTexts,
        text_idx: np.ndarray,
        item_pos: np.ndarray,
        text_pos: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Check the passages at every offset of each run and yield rows in the same format as ``matches``."""
        # Runs are concatenated. The band for item_codes[i] is text_codes[i : i + width], zeroed outside the text.
        padded_sizes = sizes + self._width
        item_idx = self._item_at[item_pos]
        min_pos = texts.offsets[text_idx]
        max_pos = texts.offsets[text_idx + 1] - 1
        item_codes = self._codes.take(
            concat_ranges(item_pos, padded_sizes), mode="clip"
        )
        positions = concat_ranges(text_pos, padded_sizes)
        run_starts = lengths_to_offsets(padded_sizes)[:-1]
        text_codes = texts.codes.take(positions, mode="clip")
        text_codes[
            (positions < np.repeat(min_pos, padded_sizes))
            | (positions > np.repeat(max_pos, padded_sizes))
        ] = 0

        # The bound holds for any q. Q-grams too short to index are much better at filtering out false positives.
        q = (self._q + 1) // 2
        hit_cumsum = lengths_to_offsets(
            _has_qgram_in_band(item_codes, text_codes, q, self._width)
        )
        required = self._settings.required_grams(np.arange(self._longest + 1), q)
        min_hits = required[np.minimum(sizes[:, None], self._lengths)].min(axis=1)
        run_hits = hit_cumsum[run_starts + sizes - q + 1] - hit_cumsum[run_starts]
        passage_counts = np.where(
            run_hits >= min_hits, np.maximum(sizes - self._shortest[item_idx] + 1, 0), 0
        )
        runs = np.repeat(np.arange(len(sizes)), passage_counts)
        starts = concat_ranges(run_starts, passage_counts)
        max_lens = (run_starts + sizes)[runs] - starts
        is_candidate = np.zeros(len(starts), bool)
        for length in self._lengths:
            passage_lens = np.minimum(max_lens, length)
            is_candidate |= (
                hit_cumsum[starts + passage_lens - q + 1] - hit_cumsum[starts]
                >= required[passage_lens]
            )

        candidates = np.flatnonzero(is_candidate)
        for offset in range(0, len(candidates), _PASSAGES_PER_BATCH):
            batch = candidates[offset : offset + _PASSAGES_PER_BATCH]
            matched, *bounds, edits = self._align(
                item_codes,
                text_codes,
                starts[batch],
                self._shortest[item_idx[runs[batch]]],
                max_lens[batch],
            )
            run = runs[batch[matched]]
            first, last = (
                texts.place(
                    np.clip(positions[bound], min_pos[run], max_pos[run]), text_idx[run]
                )
                for bound in bounds
            )
            # Quoted text matches at many consecutive offsets. Merge each such sequence into one output span.
            is_span_start = np.ones(len(run), bool)
            is_span_start[1:] = (
                (np.diff(run) != 0) | (first[1:] > last[:-1]) | (last[1:] < first[:-1])
            )
            span_idx = np.flatnonzero(is_span_start)
            spans = (
                np.minimum.reduceat(first, span_idx),
                np.maximum.reduceat(last, span_idx) + 1,
            )
            yield np.column_stack(
                [
                    text_idx[run[span_idx]],
                    item_idx[run[span_idx]],
                    *spans,
                    np.minimum.reduceat(edits, span_idx),
                ]
            )

    def _align(
        self,
        item_codes: np.ndarray,
        text_codes: np.ndarray,
        starts: np.ndarray,
        min_lens: np.ndarray,
        max_lens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Use banded alignment to find the shortest match of ``min_lens`` to ``max_lens`` characters at each start.

        Returns the indices of the matched starts, each match's first and last position in ``text_codes``, and its
        edit distance. Each dynamic programming cell stores edits * width + its starting diagonal.
        """
        width = self._width
        num_rows = min(self._longest, int(max_lens.max()))
        positions = starts + np.arange(num_rows + width)[:, None]
        passages = item_codes.take(positions[:num_rows], mode="clip")
        windows = text_codes.take(positions, mode="clip")
        edit_cost = np.min_scalar_type((num_rows + width) * width).type(width)
        cells = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(starts), axis=1
        )
        final_cells = cells.copy()
        lengths = np.zeros(len(starts), np.int64)
        for row in range(num_rows):
            next_cells = (
                cells + (windows[row : row + width] != passages[row]) * edit_cost
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = next_cells
            # Power-of-two steps combine to cover any number of insertions within the edit budget.
            for step in (1 << bit for bit in range(self._bin_bits)):
                np.minimum(
                    cells[step:], cells[:-step] + step * edit_cost, out=cells[step:]
                )
            edits = cells.min(axis=0) // edit_cost
            is_active = (lengths == 0) & (row < max_lens)
            if not (is_active & (edits <= self._budgets[num_rows])).any():
                break
            done = np.flatnonzero(
                is_active & (row + 1 >= min_lens) & (edits <= self._budgets[row + 1])
            )
            final_cells[:, done], lengths[done] = cells[:, done], row + 1
        matched = np.flatnonzero(lengths)
        final_cells = final_cells[:, matched].astype(np.int64)
        starts = starts[matched]
        edits, shift = np.divmod(final_cells.min(axis=0), width)
        return (
            matched,
            starts + shift,
            starts + final_cells.argmin(axis=0) + lengths[matched] - 1,
            edits,
        )


def _slots(codes: np.ndarray, q: int, num_slots: int) -> np.ndarray:
    """Hash the q-gram at each position to a slot. ``num_slots`` must be a power of two."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(33 - num_slots.bit_length())


def _has_qgram_in_band(
    item_codes: np.ndarray, text_codes: np.ndarray, q: int, width: int
) -> np.ndarray:
    """Check whether the q-gram at each position i of ``item_codes`` starts in ``text_codes[i : i + width]``."""
    found = np.zeros(len(item_codes), bool)
    for shift in range(min(width, len(item_codes))):
        is_equal = item_codes[: len(item_codes) - shift] == text_codes[shift:]
        for _ in range(q - 1):
            is_equal = is_equal[:-1] & is_equal[1:]
        found[: len(is_equal)] |= is_equal
    return found


def _build_normalization_table() -> np.ndarray:
    """Build a table that lowercases alphanumerics and maps the rest of the Basic Multilingual Plane to spaces."""
    char_map = np.arange(0x110000, dtype=np.uint32)
    char_map[:0x10000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, range(0x10000))
    ]
    return char_map


def _normalize_texts(texts: pa.Array, char_map: np.ndarray) -> _NormalizedTexts:
    codes = char_map.take(
        np.frombuffer(
            str(strings_to_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
    )
    keep_mask = codes != _SPACE
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[offsets < len(codes)]] = True
    source_positions = np.flatnonzero(keep_mask)
    return _NormalizedTexts(
        codes.take(source_positions),
        np.searchsorted(source_positions, offsets),
        source_positions,
        offsets,
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into blocks of at least ``target_bytes``. The last block may be smaller."""
    block, buffered_bytes = [], 0
    for batch in batches:
        block.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


def _merge_overlaps(matches: list[list[int]]) -> list[list[int]]:
    """Merge overlapping [start, end, edits] matches for one text and item, keeping the minimum edit distance."""
    merged = []
    for start, end, edits in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1:] = max(merged[-1][1], end), min(merged[-1][2], edits)
        else:
            merged.append([start, end, edits])
    return merged
