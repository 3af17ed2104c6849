"""Collocation mining: find phrases whose words co-occur far more often than they occur separately.

The design follows streaming language-model estimation (Heafield et al., 2013), with one stream of counts
per phrase length. The streams are sorted in prefix order and merged, so that at each phrase the cursor of
every shorter stream points to one of its prefixes. In suffix order, the cursors point to its suffixes.
An additional stream keys each phrase by the phrase it extends by one word. Two sorts and two merges
therefore give every phrase its left, right and extension counts without any hash lookup of counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    get,
    greatest,
    last,
    lit,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from monthwise.llm.batches import (
    WordBatch,
    to_python_list,
    strings_from_buffers,
    concat_ranges,
    split_words,
    strings_to_buffers,
    slice_text_batches,
)
from monthwise.llm.frames import sanitize_text, configure_arrow_batch_size
from monthwise.operators.ordering import top_per_group
from monthwise.session import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Phrases never span punctuation or line breaks.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
# Cap each Bloom filter at 2 ** 27 bits (16 MB).
_FILTER_BITS = 27
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXTENSIONS = -1
_TOP_K_FAN_IN = 32
_RECORDS_PER_TASK = 1_000_000
_SLICE_BYTES, _LOT_BYTES = 2 << 20, 16 << 20
_FAN_OUT = 64
_PHRASE_COUNTS_SCHEMA = "lang string, lot long, text string, counts array<long>"


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two or three words per language."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return PhraseMiner().top(documents, 2000)


@dataclass(frozen=True)
class PhraseMiner:
    """Scores phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Text is lowercased (A-Z only), split into segments on punctuation and line breaks, then tokenized on
    spaces and tabs. All occurrences count, including overlapping ones and those in duplicate rows. A phrase
    is dropped if a longer phrase containing it accounts for at least ``subsumed_percent`` of its occurrences.

    Null and empty texts contribute no words, a null language maps to 'und', and other columns are ignored.
    Empty input yields no phrases. Very long texts are processed one at a time, without truncation.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    text_col: str = "text"
    lang_col: str = "lang"

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A phrase has at least two words and occurs at least once."
            )

    def top(self, docs: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` collocations per language, with a ``rank`` by score, then ``a``, then phrase.

        Uses a multi-stage top-k so that no single task has to rank an entire language.
        """
        order = [desc("score"), desc("a"), "phrase"]
        num_buckets = _num_partitions_for(candidates := self.collocations(docs))
        while num_buckets > 1:
            salted = candidates.withColumn(
                "heat", pmod(xxhash64("phrase"), lit(num_buckets))
            )
            candidates = top_per_group(salted, ["lang", "heat"], order, count, "rank")
            num_buckets = -(-num_buckets // _TOP_K_FAN_IN)
        ranked = top_per_group(candidates, ["lang"], order, count, "rank")
        return ranked.select(
            "lang",
            col("rank").cast("long"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
            "cut",
        )

    def collocations(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``lang`` and ``phrase``, with its count ``a`` and the language's word count ``n``.

        Splitting a phrase after ``cut`` words gives parts with counts ``l`` and ``r``. Its ``score`` is the
        exact floor of 1,000,000 * a * a / (l * r). The lowest-scoring split is used; ties go to the earliest.
        """
        words, count = col("words"), col("a")
        counts = (
            self.counts(docs)
            .withColumn("words", array_remove(split("phrase", " "), ""))
            .drop("phrase")
        )
        with_suffixes = self._read_in_lockstep(
            counts, reverse(words), "suffixes", "left_extension"
        )
        enriched = self._read_in_lockstep(
            with_suffixes, words, "prefixes", "right_extension"
        )

        def score_split(k: Column) -> Column:
            left = get("prefixes", k)
            right = get("suffixes", F.size(words) - k)
            decimal_type = "decimal(19, 0)"
            score = call_function(
                "div",
                count.cast(decimal_type) * count * SCORE_SCALE,
                left.cast(decimal_type) * right,
            )
            return struct(
                score.alias("score"),
                k.cast("long").alias("cut"),
                left.alias("l"),
                right.alias("r"),
            )

        # No longer phrase can occur more often than the most frequent one-word extension.
        max_extension = greatest("left_extension", "right_extension")
        return (
            enriched.filter(
                (F.size(words) >= 2)
                & (
                    max_extension.isNull()
                    | (100 * max_extension < self.subsumed_percent * count)
                )
            )
            .withColumn(
                "weakest",
                array_min(transform(sequence(lit(1), F.size(words) - 1), score_split)),
            )
            .select(
                "lang",
                array_join(words, " ").alias("phrase"),
                "a",
                get("prefixes", 0).alias("n"),
                "weakest.*",
            )
        )

    def counts(self, docs: DataFrame) -> DataFrame:
        """Return the exact count ``a`` of each frequent ``phrase``; the empty phrase holds the total word count.

        A phrase is never more frequent than its subphrases, so lengths are counted in increasing order and a
        bounded Bloom filter prunes most phrases with a rare subphrase before the shuffle. A saturated filter
        only prunes less.

        Phrases are hashed into a fixed number of buckets (``lot``). Each text slice is pre-aggregated and
        shuffled as one row per bucket, in which even a frequent phrase appears only once.
        """
        configure_arrow_batch_size(docs.sparkSession)
        language = coalesce(col(self.lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
        texts = docs.select(
            language.alias("lang"), sanitize_text(self.text_col).alias("text")
        )
        streams = []
        num_shards = 1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // (
            _FAN_OUT * _LOT_BYTES
        )

        def aggregate_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for frequent in (
                _totals(batches).filter(pc.field("a") >= self.min_count).to_batches()
            ):
                yield frequent.add_column(
                    0, "lang", pa.repeat(key[0], frequent.num_rows)
                )

        for length in range(1, self.max_words + 1):
            bloom_filter = (
                _build_bloom_filter(streams[-1], length - 1) if streams else None
            )
            partial_counts = texts.mapInArrow(
                partial(_count_phrases, length, bloom_filter, _FAN_OUT),
                _PHRASE_COUNTS_SCHEMA,
            )
            grouped = _split_large_buckets(partial_counts, num_shards).groupBy(
                "lang", "lot"
            )
            streams.append(
                materialize(
                    grouped.applyInArrow(
                        aggregate_bucket, "lang string, phrase string, a long"
                    )
                )
            )
        return reduce(DataFrame.union, streams)

    def _read_in_lockstep(
        self, counts: DataFrame, words: Column, parts: str, extension_col: str
    ) -> DataFrame:
        """Sort-merge the count streams by ``words``.

        Adds two columns to each phrase: ``parts``, the counts of its first 0, 1, 2... words, and
        ``extension_col``, the highest count among phrases that extend ``words`` by one word.
        """

        def build_sort_key(tokens: Column) -> Column:
            # A space after every word makes a phrase's extensions sort immediately after it.
            return array_join(array_append(tokens, ""), " ").alias("key")

        length = F.size("words")
        entries = counts.select("*", build_sort_key(words), length.alias("stream"))
        extensions = counts.filter(length > 2).select(
            "lang",
            "a",
            build_sort_key(F.slice(words, 1, length - 1)),
            lit(_EXTENSIONS).alias("stream"),
        )
        prefix_cursors = {f"at_{stream}": stream for stream in range(self.max_words)}
        merged = _sort_merge_streams(
            entries.unionByName(extensions, allowMissingColumns=True),
            prefix_cursors | {"longer": _EXTENSIONS},
        )
        has_extension = (col("longer.lang") == col("lang")) & (
            col("longer.key") == col("key")
        )
        count_cols = array(*(f"{name}.a" for name in prefix_cursors)).alias(
            parts
        ), when(has_extension, col("longer.a"))
        phrases = merged.filter(col("stream") != _EXTENSIONS)
        return materialize(
            phrases.select(
                *counts.columns, count_cols[0], count_cols[1].alias(extension_col)
            )
        )


def _sort_merge_streams(records: DataFrame, cursors: dict[str, int]) -> DataFrame:
    """Sort all streams by ``lang`` and ``key``, and forward-fill the last record of each stream in ``cursors``.

    Records are range-partitioned evenly, even within the phrases of a frequent word. Each partition's
    cursors are initialized from the preceding partitions, which needs only one summary row per partition.
    """
    sort_cols = ["lang", "key", "stream", "a"]
    num_partitions = _num_partitions_for(records)
    partitioned = materialize(
        records.repartitionByRange(num_partitions, *sort_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    stream_records = {
        name: when(col("stream") == stream, struct("lang", "key", "a"))
        for name, stream in cursors.items()
    }
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_cursors = (
        partitioned.groupBy("range")
        .agg(*(F.max(record).alias(name) for name, record in stream_records.items()))
        .select(
            "range",
            *(
                F.max(name).over(preceding_window).alias(name)
                for name in stream_records
            ),
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cursor_cols = {
        name: coalesce(last(record, ignorenulls=True).over(running_window), name)
        for name, record in stream_records.items()
    }
    return (
        partitioned.repartitionById(num_partitions, "range")
        .join(broadcast(initial_cursors), "range")
        .withColumns(cursor_cols)
    )


def _num_partitions_for(records: DataFrame) -> int:
    """Choose a partition count from the row count, since the session's is sized for the much larger corpus."""
    return max(
        records.sparkSession.sparkContext.defaultParallelism,
        -(-records.count() // _RECORDS_PER_TASK),
    )


def _count_phrases(
    length: int, parts: Broadcast | None, lots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``length`` words whose two longest subphrases pass the Bloom filter ``parts``.

    Phrases are hashed into ``lots`` buckets and emitted one per line in ``text``.
    """
    translation_table = bytes.maketrans(
        _SEGMENT_DELIMITERS, b"\n" * len(_SEGMENT_DELIMITERS)
    ).lower()
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        data, offsets = strings_to_buffers(batch["text"])
        segments = pc.split_pattern(
            strings_from_buffers(
                np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
                offsets,
            ),
            "\n",
        )
        words, languages = (
            split_words(segments.values),
            batch["lang"].dictionary_encode(),
        )
        word_lang_ids = np.repeat(
            languages.indices.to_numpy(), np.diff(words.offsets[segments.offsets])
        )
        starts, hashes = _phrase_starts(words, length), _word_hashes(words)
        if parts is None:
            unique_lang_ids, totals = np.unique(word_lang_ids, return_counts=True)
            yield _pack_phrase_counts(
                languages.dictionary,
                unique_lang_ids,
                0 * totals,
                pa.repeat("", len(unique_lang_ids)),
                totals,
            )
        elif len(starts):
            bit_indices = _slots(hashes[words.codes], length - 1, len(parts.value) * 64)
            in_filter = (
                parts.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            ).astype(bool)
            starts = starts[in_filter[starts] & in_filter[starts + 1]]
        keys = {"lang": word_lang_ids[starts]} | {
            f"word{offset}": words.codes[starts + offset] for offset in range(length)
        }
        aggregated = (
            pa.table(keys)
            .group_by(list(keys), use_threads=False)
            .aggregate([([], "count_all")])
        )
        lang_ids, *codes, counts = (
            aggregated[name].to_numpy() for name in (*keys, "count_all")
        )
        bucket_ids = (
            _combine_hashes(hashes[word_codes] for word_codes in codes) >> np.uint64(24)
        ).astype(np.int64) % lots
        order, vocabulary = np.argsort(
            bucket_ids * len(languages.dictionary) + lang_ids
        ), words.vocabulary.cast(pa.string())
        phrases = pc.binary_join_element_wise(
            *(vocabulary.take(word_codes[order]) for word_codes in codes), " "
        )
        yield _pack_phrase_counts(
            languages.dictionary,
            lang_ids[order],
            bucket_ids[order],
            phrases,
            counts[order],
        )


def _split_large_buckets(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Split buckets that are ``num_shards`` times the target task size, as in a multi-pass distribution sort.

    Each pass aggregates every shard of a bucket independently and rehashes its phrases into a bounded number
    of smaller buckets. A single pass would need one row per slice and bucket, which is quadratic in corpus size.
    """
    if num_shards == 1:
        return partial_counts
    fan_out = min(num_shards, _FAN_OUT)

    def rebucket_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = _totals(batches)
        hash_fn = partial(xxhash.xxh3_64_intdigest, seed=num_shards)
        phrases = totals["phrase"].combine_chunks()
        counts = totals["a"].to_numpy()
        hashes = np.fromiter(
            map(hash_fn, to_python_list(phrases.cast(pa.binary()))),
            np.uint64,
            len(phrases),
        )
        bucket_ids = key[1].as_py() * fan_out + (hashes % np.uint64(fan_out)).astype(
            np.int64
        )
        order = np.argsort(bucket_ids)
        yield _pack_phrase_counts(
            pa.repeat(key[0], 1),
            0 * bucket_ids,
            bucket_ids[order],
            phrases.take(order),
            counts[order],
        )

    sharded = partial_counts.withColumn(
        "share", pmod(xxhash64("text", "counts"), lit(num_shards))
    )
    rebucketed = sharded.groupBy("lang", "lot", "share").applyInArrow(
        rebucket_shard, _PHRASE_COUNTS_SCHEMA
    )
    return _split_large_buckets(rebucketed, -(-num_shards // fan_out))


def _pack_phrase_counts(
    names: pa.Array,
    lang_ids: np.ndarray,
    bucket_ids: np.ndarray,
    phrases: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack each run of consecutive phrases with the same language and bucket into one row."""
    run_starts = np.flatnonzero(
        np.diff(lang_ids, prepend=-1) | np.diff(bucket_ids, prepend=-1)
    )
    group_runs = partial(
        pa.ListArray.from_arrays, np.append(run_starts, len(bucket_ids))
    )
    columns = (
        names.take(lang_ids[run_starts]),
        bucket_ids[run_starts],
        pc.binary_join(group_runs(phrases), "\n"),
        group_runs(np.int64(counts)),
    )
    return pa.record_batch(list(columns), ["lang", "lot", "text", "counts"])


def _totals(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Sum a bucket's partial counts incrementally, keeping only its distinct phrases in memory."""
    totals = pa.schema({"phrase": pa.string(), "a": pa.int64()}).empty_table()
    for batch in batches:
        phrases = pc.split_pattern(batch["text"], "\n").flatten()
        counts = batch["counts"].flatten()
        batch_counts = pa.table({"phrase": phrases, "a": counts}).cast(totals.schema)
        summed = (
            pa.concat_tables([totals, batch_counts])
            .group_by("phrase", use_threads=False)
            .aggregate([("a", "sum")])
        )
        totals = summed.rename_columns({"a_sum": "a"})
    return totals


def _build_bloom_filter(frequent_phrases: DataFrame, length: int) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of the frequent ``length``-word phrases, packed as int64."""
    num_bits = 1 << min(frequent_phrases.count().bit_length() + 6, _FILTER_BITS)

    def compute_bit_indices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            bit_indices = _slots(_word_hashes(words)[words.codes], length, num_bits)
            yield pa.record_batch({"slot": bit_indices[_phrase_starts(words, length)]})

    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
    )
    set_bits = frequent_phrases.select(col("phrase").alias("text")).mapInArrow(
        compute_bit_indices, "slot long"
    )
    packed_bits = (
        set_bits.groupBy(shiftright("slot", 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[packed_bits["word"].to_numpy()] = packed_bits["bits"].to_numpy()
    return frequent_phrases.sparkSession.sparkContext.broadcast(bitset)


def _phrase_starts(words: WordBatch, length: int) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - length + 1, 0)
    )


def _word_hashes(words: WordBatch) -> np.ndarray:
    encoded_words = to_python_list(words.vocabulary.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64, len(encoded_words)
    )


def _combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes, given as one array per word position, into phrase hashes."""
    return reduce(lambda acc, x: (acc + x) * _HASH_MULTIPLIER, hashes, np.uint64(0))


def _slots(hashes: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return the bit index of each ``length``-word window in a Bloom filter of ``size`` bits (a power of two)."""
    num_windows = max(len(hashes) - length + 1, 0)
    phrase_hashes = _combine_hashes(
        hashes[offset : offset + num_windows] for offset in range(length)
    )
    return (phrase_hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)
