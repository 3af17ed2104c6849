"""Read and write token ids as flat binary files that can be memory-mapped for training.

Each task writes one shard, made up of three headerless little-endian files:

* ``<name>.bin``: the concatenated token ids of the shard's documents, as uint16 if they fit, otherwise uint32;
* ``<name>.idx``: n + 1 uint64 offsets into the token ids, starting at 0;
* ``<name>.doc``: the int64 document ids. Documents with a null id sort first and are omitted from this file.

The Parquet ``manifest`` records each shard's ``token_base`` and ``document_base``, the prefix sums
over the preceding shards, so the shards can be read as one sequence.
"""

import itertools
import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64
from tokenizers import Tokenizer

from monthwise.llm import files
from monthwise.llm.batches import (
    to_python_list,
    strings_from_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import sanitize_text, configure_arrow_batch_size
from monthwise.session import new_run_path, create_small_df, get_task_count
from monthwise.sources import storage

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

_SHARD_SCHEMA = "name string, dtype string, documents long, tokens long"
_TOKENS_PER_BATCH = 1 << 20
_WORDS_PER_CALL = 200
_SLOTS_PER_WORD = 8
_PROBE_TEXT = (
    "It's  the 3rd of May,\tat 10:45;\nnaïve café-goers (北京) ask: why?! ... x_y"
)


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's token range and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return tokenize_and_index(docs, output_path)


def tokenize_and_index(
    docs: DataFrame, output_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable. See ``write_tokens`` for edge cases.
    """
    output_path = output_path or new_run_path(docs.sparkSession, "tokens")
    encoder = Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )
    write_tokens(docs, output_path, encoder, END_ID)
    tokens_df = read_tokens(docs.sparkSession, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


class Encoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    With ``by_word``, each distinct word is encoded once and cached, up to ``cached_words`` per
    worker. This produces the same ids several times faster, but only for tokenizers that discard
    whitespace between words. Raises ``ValueError`` if the tokenizer fails that check on a probe text.
    """

    def __init__(
        self, tokenizer_file: str, by_word: bool = False, cached_words: int = 600_000
    ):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._cached_words = cached_words
        self._cache = None
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        if by_word:
            self._learn_word_rules(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them."""
        if not self._by_word:
            return self._encode_each(to_python_list(texts))
        words = split_words(self._detach_marks(texts))
        vocabulary = words.vocabulary
        if self._ignores_case:
            vocabulary = pc.if_else(
                pc.utf8_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
            )
        ids, offsets = self._recall(vocabulary.cast(pa.string()))
        lengths = np.diff(offsets)[words.codes]
        return (
            ids[concat_ranges(offsets[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _learn_word_rules(self, vocabulary: dict[str, int]) -> None:
        """Detect normalizations that reduce the number of distinct words without changing the token ids."""

        def has_same_ids(text: str, pieces: list[str]) -> bool:
            return np.array_equal(
                self._encode_each([text])[0], self._encode_each(pieces)[0]
            )

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if not has_same_ids(_PROBE_TEXT, _PROBE_TEXT.split()) or any(
            token.split() != [token] for token in added_tokens
        ):
            raise ValueError(
                "This tokenizer's ids depend on white space, so it cannot encode word by word."
            )
        separable_punct = [
            char
            for char in string.punctuation
            if char not in "".join(added_tokens)
            and has_same_ids(f"a{char}", ["a", char])
        ]
        self._is_mark = np.isin(np.arange(256), [ord(char) for char in separable_punct])
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        is_uncased = has_same_ids(string.ascii_uppercase, [string.ascii_lowercase])
        self._ignores_case = is_uncased and not any(map(str.isalpha, added_tokens))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.id_count, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def _detach_marks(self, texts: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(texts)
        before_punct_idx = np.flatnonzero(self._is_mark.take(data[1:]))
        split_idx = before_punct_idx[self._is_letter[data[before_punct_idx]]] + 1
        return strings_from_buffers(
            np.insert(data, split_idx, ord(" ")),
            offsets + np.searchsorted(split_idx, offsets),
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-word offsets into them, encoding only cache misses."""
        self._cache = cache = self._cache or _WordCache(self._cached_words)
        word_strings = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, word_strings), np.int64, len(word_strings)) % len(
            cache.entries
        )
        cache_idx = cache.entries[slots]
        miss_idx = np.flatnonzero(
            pc.not_equal(cache.words.take(cache_idx), words).to_numpy(
                zero_copy_only=False
            )
        )

        is_alpha = np.fromiter(
            map(str.isalpha, word_strings[miss_idx]), bool, len(miss_idx)
        )
        alpha_idx = miss_idx[is_alpha]
        non_alpha_idx = miss_idx[~is_alpha]
        encoded = self._encode_plain(
            word_strings[alpha_idx].tolist()
        ), self._encode_each(word_strings[non_alpha_idx].tolist())
        encoded_idx = np.append(alpha_idx, non_alpha_idx)
        new_ids = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                for ids, offsets in encoded
            ]
        )
        cache.add(slots[encoded_idx], words.take(encoded_idx), new_ids)

        order = np.arange(len(words))
        order[encoded_idx] = len(words) + np.arange(len(encoded_idx))
        ids_per_word = pa.concat_arrays([cache.ids.take(cache_idx), new_ids]).take(
            order
        )
        return ids_per_word.flatten().to_numpy(), lengths_to_offsets(
            ids_per_word.value_lengths().to_numpy()
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, in space-joined chunks if end-of-word tokens can recover the word boundaries."""
        if self._ends_word.any():
            ids, _ = self._encode_each(
                [" ".join(chunk) for chunk in itertools.batched(words, _WORDS_PER_CALL)]
            )
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.append(0, ends)
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids_per_text), np.int64, len(ids_per_text))
        return np.fromiter(
            itertools.chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets(lengths)


class _WordCache:
    """Cache of token ids by word, backed by flat arrays that use far less memory than Python objects.

    Each word hashes to a slot, and ``entries`` maps the slot to an index into ``words`` and ``ids``. Callers
    must compare the stored word to detect hash collisions. Free slots point to index 0, the empty string.
    """

    def __init__(self, capacity: int):
        self._room = capacity
        self.entries = np.zeros(_SLOTS_PER_WORD * capacity + 1, np.int32)
        self.words = pa.array([""])
        self.ids = pa.array([[]], pa.list_(pa.uint32()))

    def add(self, slots: np.ndarray, words: pa.Array, ids: pa.ListArray) -> None:
        """Insert words into free slots, up to capacity. Nothing is evicted, as frequent words tend to appear first."""
        insert_idx = np.flatnonzero(self.entries[slots] == 0)[: self._room]
        if len(insert_idx):
            self._room -= len(insert_idx)
            self.entries[slots[insert_idx]] = len(self.words) + np.arange(
                len(insert_idx)
            )
            self.words = pa.concat_arrays([self.words, words.take(insert_idx)])
            self.ids = pa.concat_arrays([self.ids, ids.take(insert_idx)])


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Encode each row, append ``eos_id``, and write the tokens to a new version of ``path`` in ascending id order.

    A null or empty text produces only the EOS token. Duplicate rows are kept. Null ids sort first,
    and ties are broken by a hash of the text. Empty input produces an empty manifest.
    Very long texts are encoded whole, and other columns are ignored. Writes up to
    ``spark.sql.shuffle.partitions`` shards, each streamed to its files. Returns the version directory's URI.
    """
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("The end id must fit an unsigned 32-bit integer.")
    spark = docs.sparkSession
    version_path = storage.next_version_path(spark, path)
    version_uri = storage.to_qualified_uri(spark, version_path)
    dtype = "<u2" if max(encoder.id_count - 1, eos_id) < 1 << 16 else "<u4"
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        slices = slice_text_batches(batches)
        if (first := next(slices, None)) is not None:
            shard = _write_shard(
                itertools.chain([first], slices),
                version_uri,
                broadcast_encoder.value,
                eos_id,
                dtype,
            )
            yield pa.RecordBatch.from_pylist([shard])

    configure_arrow_batch_size(spark)
    sorted_df = (
        docs.select(
            col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
        )
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(get_task_count(spark), "id", "tie")
        .sortWithinPartitions("id", "tie")
    )
    shards = sorted(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).collect())
    broadcast_encoder.unpersist()
    document_bases = itertools.accumulate(
        (shard.documents for shard in shards), initial=0
    )
    token_bases = itertools.accumulate((shard.tokens for shard in shards), initial=0)
    manifest_rows = [
        (*shard, *bases) for shard, *bases in zip(shards, document_bases, token_bases)
    ]
    manifest_df = create_small_df(
        spark, manifest_rows, f"{_SHARD_SCHEMA}, document_base long, token_base long"
    )
    manifest_df.write.parquet(f"{version_path}/manifest")
    return version_uri


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, zero-based ``position``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array column or, if ``packed`` is set, a binary column of little-endian uint32 values.
    """
    version_path = storage.require_version_path(spark, path, files.COMMIT_MARKER)
    version_uri = storage.to_qualified_uri(spark, version_path)
    manifest_df = spark.read.parquet(f"{version_path}/manifest")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(version_uri, shard, packed)

    schema = f"doc_id long, position long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return manifest_df.repartition(get_task_count(spark), "name").mapInArrow(
        read_partition, schema
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    version_uri: str,
    encoder: Encoder,
    eos_id: int,
    dtype: str,
) -> dict:
    name = files.make_part_name()
    n_docs = 0
    n_tokens = 0
    with (
        files.open_output_stream(f"{version_uri}/{name}.bin") as token_file,
        files.open_output_stream(f"{version_uri}/{name}.idx") as offset_file,
        files.open_output_stream(f"{version_uri}/{name}.doc") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8").tobytes())
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ends = n_tokens + offsets[1:] + np.arange(1, len(offsets))
            token_file.write(
                np.insert(ids.astype(dtype), offsets[1:], eos_id).tobytes()
            )
            offset_file.write(ends.astype("<u8").tobytes())
            doc_id_file.write(
                batch["id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_tokens = n_docs + batch.num_rows, int(ends[-1])
    return {"name": name, "dtype": dtype, "documents": n_docs, "tokens": n_tokens}


def _read_shard(
    version_uri: str, shard: dict, packed: bool
) -> Iterator[pa.RecordBatch]:
    path_prefix = f"{version_uri}/{shard['name']}"
    dtype = np.dtype(shard["dtype"])
    with (
        files.open_mapped(f"{path_prefix}.bin") as token_file,
        files.open_mapped(f"{path_prefix}.idx") as offset_file,
        files.open_mapped(f"{path_prefix}.doc") as doc_id_file,
    ):
        if token_file.size() != shard[
            "tokens"
        ] * dtype.itemsize or offset_file.size() != 8 * (shard["documents"] + 1):
            raise ValueError(
                f"The files of {path_prefix} do not have the sizes that the manifest states."
            )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        non_null_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [pa.nulls(shard["documents"] - len(non_null_ids), pa.int64()), non_null_ids]
        )
        batch_boundaries = np.flatnonzero(np.diff(offsets[1:] // _TOKENS_PER_BATCH)) + 1
        for start, end in itertools.pairwise(
            [0, *batch_boundaries.tolist(), shard["documents"]]
        ):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                token_file.read_buffer(int(batch_offsets[-1]) * dtype.itemsize), dtype
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "position": shard["document_base"] + np.arange(start, end),
                    "start": shard["token_base"] + offsets[start:end],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": _id_column(ids, batch_offsets.astype(np.int32), packed),
                }
            )


def _id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
    buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
