"""Token alignment between two tokenizers, for cross-tokenizer knowledge distillation.

A *shared boundary* is a byte offset at which a token ends in both tokenizations. Each text is split
recursively at a shared boundary near its midpoint, found by binary search. A span with no interior
shared boundary is a *group*: the shortest token sequences from each side that cover the same bytes.
A *link* pairs a group's last A token with its last B token.
"""

import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    concat,
    lit,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from monthwise.llm.batches import (
    to_python_list,
    strings_from_buffers,
    lengths_to_offsets,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import sanitize_text, configure_arrow_batch_size
from monthwise.session import materialize

_SLICE_BYTES = 1 << 19
_CACHED_BYTES = 6 << 20
_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def tokenizer_alignment_summary(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report the corpus frequency of its links."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(
        f"{model_dir}/byte_bpe_50k.json", f"{model_dir}/piece_bpe_32k.model"
    )
    return aligner.summary(spark.read.parquet(f"{data_dir}/documents.parquet"))


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts.

    Text i spans tokens ``offsets[i]`` to ``offsets[i + 1]``. ``ends`` holds each token's end byte offset in the batch.
    """

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Alignment(NamedTuple):
    """Aligned token groups for a batch of texts.

    Text i spans groups ``offsets[i]`` to ``offsets[i + 1]``. A group is stored as its last token index on each side.
    """

    a: TokenBatch
    b: TokenBatch
    last_a: np.ndarray
    last_b: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenAligner:
    """Aligns a byte-level tokenizer (side A, a JSON file) with a SentencePiece model that prepends a space (side B).

    Both sides encode the text with a leading space and treat special token strings as plain text. Null or
    empty texts produce no tokens, as do texts that fail to round-trip on either side. Null ids are allowed,
    duplicate rows are counted separately, and other columns are ignored. Empty input gives empty results.
    Very long texts are aligned whole, one at a time. The tokenizer files are read on the driver.
    """

    byte_level_path: str
    piece_model_path: str
    id_col: str = "doc_id"
    text_col: str = "text"

    def align(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id and ``groups``, each with ``a_ids``, ``b_ids`` and an ``end`` byte offset."""
        schema = "groups array<struct<a_ids: array<int>, b_ids: array<int>, end: long>>"
        return self._describe(docs, _groups, schema).withColumnRenamed(
            "id", self.id_col
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the ``count`` of links per (``a_id``, ``b_id``) pair, as a mapping between the vocabularies."""
        encoders = self._encoders()
        a_id = call_function("div", col("pair"), lit(encoders.b_size))
        b_id = col("pair") % encoders.b_size
        counts_df = _pair_counts(self._digests(docs), encoders.pair_type)
        return counts_df.select(a_id.alias("a_id"), b_id.alias("b_id"), "count")

    def summary(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, its token, group and link counts, and a digest of its groups.

        ``count_sum`` sums the frequency of each link's id pair across ``docs``. ``n_best`` counts the
        links whose pair is the most frequent for its B id, including ties. ``groups_sha256`` hashes
        the ids serialized as ``a1,a2|b1;a3|b2,b3``, and is empty if there are no tokens.

        In every link, one token is a suffix of the other. This bounds the number of distinct pairs at about
        twice the vocabularies' size in bytes, regardless of corpus size, so the counts are safe to broadcast.
        """
        digests_df = materialize(self._digests(docs))
        encoders = self._encoders()
        pair_type = encoders.pair_type
        counts_table = _pair_counts(digests_df, pair_type).toArrow().sort_by("pair")
        pairs = counts_table["pair"].to_numpy()
        counts = counts_table["count"].to_numpy()
        max_counts = np.zeros(encoders.b_size, np.int64)
        np.maximum.at(max_counts, pairs % encoders.b_size, counts)
        is_best = counts == max_counts[pairs % encoders.b_size]
        broadcast_stats = docs.sparkSession.sparkContext.broadcast(
            (pairs.astype(pair_type), is_best, counts)
        )

        @arrow_udf("n_best long, count_sum long")
        def compute_link_stats(links: pa.Array) -> pa.Array:
            (pair_keys, *metrics), (data, offsets) = (
                broadcast_stats.value,
                strings_to_buffers(links),
            )
            indices = pc.index_in(data.view(pair_type), pa.array(pair_keys)).to_numpy()
            sums = [
                np.diff(
                    lengths_to_offsets(metric[indices])[offsets // pair_type.itemsize]
                )
                for metric in metrics
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        stats_df = digests_df.withColumn("usualness", compute_link_stats("links"))
        return stats_df.select(
            col("id").alias(self.id_col), *_SIZE_COLUMNS, "usualness.*", "groups_sha256"
        )

    def _digests(self, docs: DataFrame) -> DataFrame:
        size_schema = ", ".join(f"{name} long" for name in _SIZE_COLUMNS)
        return self._describe(
            docs,
            _summarize_alignment,
            f"{size_schema}, groups_sha256 string, links binary",
        )

    def _describe(
        self,
        docs: DataFrame,
        to_columns: Callable[["_Encoders", Alignment], dict],
        schema: str,
    ) -> DataFrame:
        """Align each text and return its ``id`` with the columns that ``to_columns`` derives from the alignment."""
        configure_arrow_batch_size(docs.sparkSession)
        broadcast_models = docs.sparkSession.sparkContext.broadcast(self._models())

        def align_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoders = None
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                encoders = encoders or _Encoders(*broadcast_models.value)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        **to_columns(
                            encoders, align_tokens(*encoders.encode(batch["text"]))
                        ),
                    }
                )

        text = sanitize_text(self.text_col)
        prefixed_text = when(
            octet_length(col(self.text_col).cast("string")) > 0, concat(lit(" "), text)
        )
        input_df = docs.select(
            col(self.id_col).cast("long").alias("id"),
            prefixed_text.otherwise("").alias("text"),
        )
        return input_df.mapInArrow(align_partition, f"id long, {schema}")

    def _models(self) -> tuple[str, bytes]:
        return (
            Path(self.byte_level_path).read_text(encoding="utf-8"),
            Path(self.piece_model_path).read_bytes(),
        )

    def _encoders(self) -> "_Encoders":
        return _Encoders(*self._models())


def align_tokens(a: TokenBatch, b: TokenBatch) -> Alignment:
    """Align two tokenizations of the same texts into groups, vectorized over all spans at each recursion depth."""
    a_to_b = np.full(len(a.ids), -1)

    def split_spans(first: np.ndarray, last: np.ndarray) -> None:
        """Recursively split the spans of A tokens from ``first`` to ``last`` at shared boundaries."""
        splittable = np.flatnonzero(first < last)
        if len(splittable):
            first, last = first[splittable], last[splittable]
            a_idx, b_idx = _find_central_boundary(a.ends, b.ends, first, last - 1)
            found = np.flatnonzero(a_idx >= 0)
            split_idx = a_idx[found]
            a_to_b[split_idx] = b_idx[found]
            split_spans(
                np.column_stack([first[found], split_idx + 1]).ravel(),
                np.column_stack([split_idx, last[found]]).ravel(),
            )

    nonempty_idx = np.flatnonzero(np.diff(a.offsets))
    a_to_b[a.offsets[nonempty_idx + 1] - 1] = b.offsets[nonempty_idx + 1] - 1
    split_spans(a.offsets[nonempty_idx], a.offsets[nonempty_idx + 1] - 1)
    last_a = np.flatnonzero(a_to_b >= 0)
    return Alignment(a, b, last_a, a_to_b[last_a], np.searchsorted(last_a, a.offsets))


def _find_central_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of the shared boundary nearest the midpoint of A tokens ``low`` to ``high``.

    The A index is -1 if there is none. Each end offset is looked up in ``b_ends`` by binary search.
    The search radius doubles on each iteration, which keeps long groups cheap.
    """
    mid = (low + high) >> 1
    b_idx = np.searchsorted(b_ends, a_ends[mid])
    is_boundary = b_ends[b_idx] == a_ends[mid]
    a_idx = np.where(is_boundary, mid, -1)
    pending = np.flatnonzero(~is_boundary)
    radius = 1
    while len(pending := pending[mid[pending] + radius <= high[pending]]):
        deltas = np.outer(np.arange(radius, 2 * radius), [1, -1]).ravel()
        a_candidates = np.clip(
            mid[pending, None] + deltas, low[pending, None], high[pending, None]
        )
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_boundary = b_ends[b_candidates] == a_ends[a_candidates]
        nearest = np.arange(len(pending)), is_boundary.argmax(axis=1)
        found = is_boundary[nearest]
        a_idx[pending[found]], b_idx[pending[found]] = (
            a_candidates[nearest][found],
            b_candidates[nearest][found],
        )
        pending, radius = pending[~found], 2 * radius
    return a_idx, b_idx


class _Encoders:
    """Wraps both tokenizers and their token-to-bytes lookup tables.

    If neither tokenizer merges a word with the space that follows it, each distinct word is encoded once
    and stored in a size-bounded cache. Otherwise, texts are encoded whole.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self._a = Tokenizer.from_str(byte_level_json)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        a_bytes = _byte_level_token_bytes(self._a)
        b_bytes = _sentencepiece_token_bytes(self._b)
        self._spellings = [
            pa.array(vocab_bytes, pa.large_binary())
            for vocab_bytes in (a_bytes, b_bytes)
        ]
        self.b_size = len(b_bytes)
        self.pair_type = np.min_scalar_type(len(a_bytes) * len(b_bytes))
        id_strings = pa.array(
            np.arange(max(len(a_bytes), len(b_bytes))).repeat(3)
        ).cast(pa.string())
        self.written = pc.binary_join_element_wise(
            id_strings, pa.array([",", "|", ";"] * (len(id_strings) // 3)), ""
        )

        pre_config = (
            json.loads(self._a.pre_tokenizer.__getstate__())
            if self._a.pre_tokenizer
            else {}
        )
        a_splits_words = (
            self._a.normalizer is None
            and pre_config.get("type") == "ByteLevel"
            and pre_config.get("use_regex")
        )
        b_splits_words = not any(map(re.compile(b"[^ ] ").search, b_bytes))
        self._ends_word = _build_word_ending_table() & bool(
            a_splits_words and b_splits_words
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode texts with both tokenizers, treating any that fail to round-trip on either side as empty.

        Each text must be empty or start with a space.
        """
        data, offsets = strings_to_buffers(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        is_start = np.zeros(len(data) + 1, bool)
        is_start[spaces] = self._ends_word[data[spaces - 2], data[spaces - 1]]
        # Side B cannot encode a lone space, so keep a text's trailing space with the preceding word.
        is_start[offsets - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = strings_from_buffers(data, starts).dictionary_encode()
        cache_idx = self._rows(to_python_list(words.dictionary))[words.indices]
        word_offsets = np.searchsorted(starts, offsets)

        token_batches = []
        is_lossless = np.ones(len(texts), bool)
        for cached_ids, vocab_bytes in zip(self._ids, self._spellings):
            ids_per_word = cached_ids.take(cache_idx)
            token_offsets = ids_per_word.offsets.to_numpy()[word_offsets]
            decoded_bytes, byte_offsets = strings_to_buffers(
                vocab_bytes.take(ids_per_word.values)
            )
            decoded_texts = strings_from_buffers(
                decoded_bytes, byte_offsets[token_offsets]
            )
            is_lossless &= pc.equal(
                decoded_texts, strings_from_buffers(data, offsets)
            ).to_numpy(zero_copy_only=False)
            token_batches.append(
                TokenBatch(
                    ids_per_word.values.to_numpy(), byte_offsets[1:], token_offsets
                )
            )
        return (
            tuple(token_batches)
            if is_lossless.all()
            else self.encode(pc.if_else(is_lossless, texts, ""))
        )

    def _rows(self, words: list[str]) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses. ``words`` must be distinct."""
        if self._held > _CACHED_BYTES:
            self._forget()
        cache_idx = np.fromiter(
            map(self._known.get, words, itertools.repeat(-1)), np.int64, len(words)
        )
        miss_idx = np.flatnonzero(cache_idx < 0)
        new_words = [words[i] for i in miss_idx.tolist()]
        cache_idx[miss_idx] = len(self._known) + np.arange(len(new_words))
        self._known.update(zip(new_words, cache_idx[miss_idx].tolist()))
        self._held += sum(map(len, new_words))
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(
                new_words, add_special_tokens=False
            )
        ]
        b_ids = (
            self._b.encode([word[1:] for word in new_words], num_threads=1)
            if new_words
            else []
        )
        self._ids = [
            pa.concat_arrays([cached, pa.array(ids, cached.type)])
            for cached, ids in zip(self._ids, (a_ids, b_ids))
        ]
        return cache_idx

    def _forget(self) -> None:
        self._known, self._held, self._ids = (
            {},
            0,
            [pa.array([], pa.large_list(pa.int32()))] * 2,
        )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary.

    Visible Latin-1 characters map to their own byte. The remaining bytes use consecutive code points from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(0x100) if byte not in visible), 0x100)
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    is_byte = re.compile("<0x[0-9A-F]{2}>").fullmatch
    return [
        (
            bytes.fromhex(piece[3:5])
            if is_byte(piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in pieces
    ]


def _build_word_ending_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, that is True if they rule out trailing whitespace."""
    table = np.ones((256, 256), bool)
    table[:, : ord(" ") + 1] = False
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(space.encode()[-2:])] = False
    return table


def _groups(encoders: _Encoders, aligned: Alignment) -> dict[str, pa.Array]:
    sides = (aligned.a, aligned.last_a), (aligned.b, aligned.last_b)
    ids = [
        pa.ListArray.from_arrays(np.append(0, last + 1), tokens.ids)
        for tokens, last in sides
    ]
    text_starts = np.append(0, aligned.a.ends)[aligned.a.offsets[:-1]]
    ends = aligned.a.ends[aligned.last_a] - np.repeat(
        text_starts, np.diff(aligned.offsets)
    )
    groups = pa.StructArray.from_arrays(
        [*ids, pa.array(ends)], ["a_ids", "b_ids", "end"]
    )
    return {"groups": pa.ListArray.from_arrays(aligned.offsets, groups)}


def _summarize_alignment(
    encoders: _Encoders, aligned: Alignment
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's size columns, the digest of its groups, and its ``links`` as packed id pairs."""
    a, b, last_a, last_b, offsets = aligned
    # Each code is 3 * token id + the index of the delimiter that follows the id.
    a_codes = 3 * a.ids
    b_codes = 3 * b.ids
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    a_codes[last_a] += 1
    b_codes[last_b] += 2
    a_sizes = np.diff(last_a, prepend=-1)
    b_sizes = np.diff(last_b, prepend=-1)
    codes[np.arange(len(a.ids)) + np.repeat(last_b + 1 - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b.ids)) + np.repeat(last_a + 1, b_sizes)] = b_codes
    serialized, byte_offsets = strings_to_buffers(encoders.written.take(codes))
    bounds = itertools.pairwise(byte_offsets[a.offsets + b.offsets].tolist())
    digests = [
        hashlib.sha256(serialized[start : end - 1]).hexdigest() if end > start else ""
        for start, end in bounds
    ]

    pairs = (a.ids[last_a].astype(np.int64) * encoders.b_size + b.ids[last_b]).astype(
        encoders.pair_type
    )
    links = (
        strings_from_buffers(pairs, offsets * pairs.itemsize)
        .cast(pa.large_binary())
        .cast(pa.binary())
    )
    # Tokens are never empty, so each shared boundary ends exactly one token per side and n_links equals n_groups.
    sizes = map(np.diff, (a.offsets, b.offsets, offsets, offsets))
    return dict(zip(_SIZE_COLUMNS, sizes)) | {
        "groups_sha256": pa.array(digests, pa.string()),
        "links": links,
    }


def _pair_counts(digests_df: DataFrame, pair_type: np.dtype) -> DataFrame:
    def count_pairs_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(
                strings_to_buffers(batch["links"])[0].view(pair_type),
                return_counts=True,
            )
            yield pa.record_batch({"pair": pairs.astype(np.int64), "count": counts})

    partial_counts_df = digests_df.select("links").mapInArrow(
        count_pairs_per_batch, "pair long, count long"
    )
    return partial_counts_df.groupBy("pair").agg(F.sum("count").alias("count"))
