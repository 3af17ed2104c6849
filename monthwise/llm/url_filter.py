"""URL filtering with allow and block rules, looked up in a sorted array of 64-bit hashes.

Rules are sorted by the xxhash of their text and written as Arrow files that tasks memory-map.
This avoids a broadcast or join for rule lists of any size: workers on a machine share one copy in
the page cache, and pages are evaluated without a shuffle, so host skew has no effect.
Memory mapping requires a mounted filesystem. On an object store, each task loads the shards it needs into memory.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from monthwise.llm import files
from monthwise.llm.frames import sanitize_text, temp_column_name
from monthwise.session import new_run_path, create_small_df
from monthwise.sources import storage

# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_AUTHORITY_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHARD_SCHEMA = "name string, first_key long, key_bits int, host_labels int, path_lengths array<int>"


def url_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the URL rules and assign each page the verdict of its longest matching rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    index = RuleIndex.write(rules, output or new_run_path(spark, "url-rules"))
    return index.judge(pages).select("page_id", "host", "path", "rule", "verdict")


@dataclass(frozen=True)
class RuleIndex:
    """A persisted rule index. A rule matches URLs by path prefix on its host and all subdomains."""

    shards: Sequence[str]
    first_keys: Sequence[int]
    key_bits: int
    host_labels: int
    path_lengths: Sequence[int]

    @classmethod
    def write(cls, rules: DataFrame, path: str, key_bits: int = 64) -> "RuleIndex":
        """Write a new index version under ``path`` from ``host``, ``path`` and ``verdict`` (allow or block) columns.

        A null rule path matches every URL on the host. Other paths get a leading slash if it is missing.
        Rules without a host or a valid verdict are ignored. Among duplicate rules, block takes precedence.
        Reducing ``key_bits`` only increases hash collisions, which never change a verdict.
        """
        host = translate(
            sanitize_text("host"), string.ascii_uppercase, string.ascii_lowercase
        )
        prefix = regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
        unique_rules = (
            rules.filter((host != "") & col("verdict").isin("allow", "block"))
            .groupBy(
                concat(host, prefix).alias("rule"),
                size(split(host, r"\.")).alias("host_labels"),
                F.length(prefix).alias("path_length"),
            )
            .agg(bool_or(col("verdict") == "block").alias("blocks"))
            .withColumn("key", _hash_rule(col("rule"), key_bits))
        )
        version_path = storage.next_version_path(rules.sparkSession, path)
        version_uri = storage.to_qualified_uri(rules.sparkSession, version_path)
        sorted_rules = unique_rules.repartitionByRange("key").sortWithinPartitions(
            "key"
        )
        manifest = sorted_rules.mapInArrow(
            lambda batches: _write_shard(batches, version_uri, key_bits), _SHARD_SCHEMA
        )
        manifest.write.parquet(f"{version_path}/manifest")
        return cls.load(rules.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleIndex":
        version_path = storage.require_version_path(spark, path, files.COMMIT_MARKER)
        version_uri = storage.to_qualified_uri(spark, version_path)
        manifest = spark.read.parquet(f"{version_path}/manifest")
        shards = sorted(manifest.collect(), key=lambda shard: shard.first_key)
        return cls(
            [f"{version_uri}/{shard.name}" for shard in shards],
            [shard.first_key for shard in shards],
            max((shard.key_bits for shard in shards), default=64),
            max((shard.host_labels for shard in shards), default=1),
            sorted({length for shard in shards for length in shard.path_lengths}),
        )

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns of ``pages``.

        The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
        path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
        The longest matching rule applies, with ties broken by the longer host. If no rule matches or the
        index is empty, the rule is null and the verdict is ``default``. Rows are evaluated independently,
        URLs are never truncated, and empty input produces an empty result.
        """
        host, path = (
            regexp_extract(sanitize_text(url_col), _AUTHORITY_PATH_PATTERN, group)
            for group in (1, 2)
        )
        host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
        candidates_col = temp_column_name()
        match_col = temp_column_name()

        @arrow_udf("rule string, blocks boolean")
        def find_longest_match(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            index = _ShardedIndex(self)
            for candidate_lists, key_lists in batches:
                yield index.longest_match(candidate_lists, key_lists)

        keys = transform(
            candidates_col, lambda candidate: _hash_rule(candidate, self.key_bits)
        )
        is_blocked = col(match_col)["blocks"]
        verdict = (
            when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
        )
        return (
            pages.withColumns({"host": host, "path": path})
            .withColumn(candidates_col, self._candidates(col("host"), col("path")))
            .withColumn(match_col, find_longest_match(candidates_col, keys))
            .withColumns({"rule": col(match_col)["rule"], "verdict": verdict})
            .drop(candidates_col, match_col)
        )

    def _candidates(self, host: Column, path: Column) -> Column:
        """Generate candidate rules, longest host first, limited to the index's host depth and path lengths."""
        label_counts = sequence(
            least(size(split(host, r"\.")), lit(self.host_labels)), lit(1)
        )
        lengths = F.filter(
            lit(np.array(self.path_lengths, np.int32)),
            lambda length: length <= F.length(path),
        )

        def build_host_candidates(num_labels: Column) -> Column:
            suffix = call_function("substring_index", host, lit("."), -num_labels)
            return transform(lengths, lambda length: concat(suffix, left(path, length)))

        return flatten(transform(label_counts, build_host_candidates))


class _ShardedIndex:
    """Task-local index reader that memory-maps each shard on first lookup."""

    def __init__(self, index: RuleIndex):
        self._uris = index.shards
        self._first_keys = np.array(index.first_keys, np.int64)
        self._open = {}

    def longest_match(
        self, candidate_lists: pa.ListArray, key_lists: pa.ListArray
    ) -> pa.StructArray:
        """Return the longest indexed rule in each candidate list, breaking ties by list order."""
        candidates = candidate_lists.flatten()
        hashes = key_lists.flatten().to_numpy()
        is_match, is_blocked = np.zeros((2, len(hashes)), bool)
        shard_ids = np.searchsorted(self._first_keys, hashes, "right") - 1
        for shard_id in np.unique(shard_ids[shard_ids >= 0]).tolist():
            for hits, rules in self._probe(
                shard_id, candidates, hashes, np.flatnonzero(shard_ids == shard_id)
            ):
                is_match[hits], is_blocked[hits] = True, rules["blocks"].to_numpy(
                    zero_copy_only=False
                )
        matches = np.flatnonzero(is_match)
        matches = matches[
            np.argsort(-pc.utf8_length(candidates).to_numpy()[matches], kind="stable")
        ]
        rows, first_match = np.unique(
            np.repeat(np.arange(len(candidate_lists)), candidate_lists.value_lengths())[
                matches
            ],
            return_index=True,
        )
        best_matches = np.full(len(candidate_lists), -1)
        best_matches[rows] = matches[first_match]
        indices = pa.array(best_matches, mask=best_matches < 0)
        return pa.StructArray.from_arrays(
            [candidates.take(indices), pa.array(is_blocked).take(indices)],
            ["rule", "blocks"],
        )

    def _probe(
        self,
        shard_id: int,
        candidates: pa.Array,
        hashes: np.ndarray,
        indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Binary search a shard for the hashes, then compare rule text to resolve collisions."""
        if shard_id not in self._open:
            self._open[shard_id] = pa.ipc.open_file(
                files.open_mapped(self._uris[shard_id])
            ).get_batch(0)
        shard = self._open[shard_id]
        positions, ends = (
            np.searchsorted(shard["key"].to_numpy(), hashes[indices], side)
            for side in ("left", "right")
        )
        while (pending := positions < ends).any():
            indices, positions, ends = (
                indices[pending],
                positions[pending],
                ends[pending],
            )
            stored_rules = shard.take(positions)
            is_equal = pc.equal(
                stored_rules["rule"], candidates.take(indices)
            ).to_numpy(zero_copy_only=False)
            yield indices[is_equal], stored_rules.filter(is_equal)
            positions = positions + 1


def _hash_rule(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _write_shard(
    batches: Iterable[pa.RecordBatch], output_dir: str, key_bits: int
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    rules = pa.concat_batches(non_empty_batches)
    name = f"{files.make_part_name()}.arrow"
    shard = rules.select(["key", "rule", "blocks"])
    with files.open_output_stream(f"{output_dir}/{name}") as file, pa.ipc.new_file(
        file, shard.schema
    ) as writer:
        writer.write(shard)
    yield pa.record_batch(
        {
            "name": [name],
            "first_key": rules["key"][:1],
            "key_bits": pa.array([key_bits], pa.int32()),
            "host_labels": pa.array([pc.max(rules["host_labels"])]),
            "path_lengths": pa.array([pc.unique(rules["path_length"]).to_numpy()]),
        }
    )
