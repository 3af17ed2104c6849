"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. Identical shingle sets share a key, so exact duplicates are counted only once.
2. A prefilter counts shingles in one slice of the hash space across the corpus. A set with more
   unshared shingles than the threshold allows cannot match, which eliminates most of a corpus.
3. Shingles of the remaining sets are ordered by exact frequency. Two similar sets must share one
   of their rarest shingles, so sets are grouped by those (prefix filtering). Shingles that first
   occur in the same set form one group, which avoids shuffling near-duplicates once per shingle.
4. Groups are split into tiles of bounded size, and each tile is joined using a prefix tree.

No step introduces false negatives. Shingles and sets are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from monthwise.llm.batches import (
    to_python_list,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from monthwise.llm.components import (
    TILE_KEYS,
    assign_block,
    connected_components,
    replicate_to_tiles,
    with_component_ids,
)
from monthwise.llm.frames import (
    MaterializedTable,
    row_key,
    sanitize_text,
    temp_column_name,
    configure_arrow_batch_size,
)
from monthwise.session import materialize, get_task_count

# The prefilter samples (1 - threshold) of the hash space, plus this margin.
_PREFILTER_MARGIN = 0.125


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return JaccardJoin(words=3, threshold=0.9).components(documents)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words yields
    one shingle. Null, empty or blank text yields none and never matches. Rows with null or duplicate
    ids are processed normally. Only ``id_col`` and ``text_col`` are read. Long texts are not
    truncated, and empty input produces an empty result.

    ``block_sets`` and ``block_shingles`` limit the data held per task; they do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    block_sets: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        """
        profiles = self._profiles(docs)
        labeled = with_component_ids(
            profiles.select("id", "key", "size"),
            self._connect(self._sets(docs, profiles)),
        )
        output_cols = col("id").alias(self.id_col), col("size").alias("n_shingles")
        return labeled.select(*output_cols, "component_id", "component_size")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for every matching pair of distinct shingle sets.

        Documents with identical sets are represented by their smallest id.
        """
        sets = self._sets(docs, self._profiles(docs))
        blocks = col("blocks")
        tiles = replicate_to_tiles(
            self._groups(sets), assign_block(blocks), blocks
        ).withColumn("component", col("key"))
        pairs = materialize(self._join_tiles(tiles, sets, spanning=False).distinct())
        for side in ("left", "right"):
            pairs = pairs.join(
                sets.select(col("key").alias(side), col("id").alias(f"{side}_id")), side
            )
        ids = array_sort(array("left_id", "right_id"))
        return pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, plus all rows without words.

        Ties are broken by the smaller text hash. Among rows with the same id and text, an arbitrary one is kept.
        """
        profiles = self._profiles(docs)
        labeled = (
            profiles.filter(col("size") > 0)
            .join(self._connect(self._sets(docs, profiles)), "key", "left")
            .withColumn("component", coalesce("component", "key"))
        )
        first_key = min_by("row_key", struct(isnull("id"), "id", "row_key")).alias(
            "first"
        )
        duplicate_groups = MaterializedTable(
            labeled.groupBy("component")
            .agg(first_key, count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        dedup_keys = MaterializedTable(
            labeled.join(duplicate_groups.join_side, "component")
            .groupBy("row_key", (col("row_key") == col("first")).alias("stays"))
            .count()
            .filter(~col("stays") | (col("count") > 1)),
            col("stays"),
        )
        key = row_key(self.id_col, self.text_col)
        temp_col = temp_column_name()
        join_key = col("row_key").alias(temp_col)
        join_condition = key.eqNullSafe(col(temp_col))
        unaffected_docs = docs.join(
            dedup_keys.join_side.select(join_key), join_condition, "left_anti"
        )
        if not dedup_keys.flagged:
            return unaffected_docs
        exact_duplicates = docs.join(
            dedup_keys.join_side.filter(col("stays")).select(join_key),
            join_condition,
            "left_semi",
        )
        return unaffected_docs.union(
            exact_duplicates.withColumn(temp_col, key)
            .dropDuplicates([temp_col])
            .drop(temp_col)
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _enough(self, overlap: Column) -> Column:
        """Check whether a set could reach the threshold with only ``overlap`` shared shingles."""
        return (
            overlap * self._fraction.denominator
            >= col("size") * self._fraction.numerator
        )

    def _shingled(self, docs: DataFrame, sample_fraction: float) -> DataFrame:
        """Compute each row's set ``key``, ``size`` and the ``shingles`` within ``sample_fraction`` of the hash space."""
        width = self.words
        max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

        def shingle_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                sets = shingle_sets(batch["text"], width)
                sizes = np.array([len(hashes) for hashes in sets])
                keys = np.array(
                    [xxhash.xxh3_64_intdigest(hashes) for hashes in sets], np.uint64
                ).view(np.int64)
                sampled = [
                    hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
                ]
                offsets = lengths_to_offsets(
                    [len(hashes) for hashes in sampled]
                ).astype(np.int32)
                shingles = pa.ListArray.from_arrays(
                    offsets, np.concatenate(sampled).view(np.int64)
                )
                columns = [
                    batch["id"],
                    batch["row_key"],
                    pa.array(keys, mask=sizes == 0),
                    sizes,
                    shingles,
                ]
                yield pa.record_batch(
                    columns, ["id", "row_key", "key", "size", "shingles"]
                )

        configure_arrow_batch_size(docs.sparkSession)
        input_df = docs.select(
            col(self.id_col).cast("long").alias("id"),
            row_key(self.id_col, self.text_col).alias("row_key"),
            sanitize_text(self.text_col).alias("text"),
        )
        return input_df.mapInArrow(
            shingle_batches,
            "id long, row_key long, key long, size long, shingles array<long>",
        )

    def _profiles(self, docs: DataFrame) -> DataFrame:
        return materialize(self._shingled(docs, 1 - self.threshold + _PREFILTER_MARGIN))

    def _sets(self, docs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the full distinct sets that pass the prefilter, each with a ``number`` that is cheaper to shuffle."""
        unshared_counts = (
            profiles.select("key", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("key").alias("key"), F.max("key").alias("last_key"))
            .filter(col("key") == col("last_key"))
            .groupBy("key")
            .agg(count("*").alias("unshared"))
        )
        non_empty = profiles.filter(col("size") > 0)
        distinct_sets = non_empty.groupBy("key").agg(
            F.min("id").alias("id"), F.max("size").alias("size")
        )
        passes_prefilter = self._enough(col("size") - coalesce("unshared", lit(0)))
        candidate_ids = MaterializedTable(
            distinct_sets.join(unshared_counts, "key", "left")
            .filter(passes_prefilter)
            .select("id")
        )
        candidate_id_col = temp_column_name()
        is_candidate = col(self.id_col).cast("long").eqNullSafe(col(candidate_id_col))
        candidate_docs = docs.join(
            candidate_ids.join_side.toDF(candidate_id_col), is_candidate, "left_semi"
        )
        surrogate_key = monotonically_increasing_id()
        full_sets = self._shingled(candidate_docs, 1.0).filter(col("size") > 0)
        sets = MaterializedTable(
            full_sets.drop("row_key").withColumn("number", surrogate_key)
        )
        if sets.rows == candidate_ids.rows:
            return sets.table
        # Duplicate ids matched extra rows in the semi join, so deduplicate by set key.
        aggregations = (
            F.min("id").alias("id"),
            F.max("size").alias("size"),
            first("shingles").alias("shingles"),
        )
        return materialize(
            sets.table.groupBy("key")
            .agg(*aggregations)
            .withColumn("number", surrogate_key)
        )

    def _groups(self, sets: DataFrame) -> DataFrame:
        """Group sets so that similar sets share a group, adding each set's ``load`` and the group's ``blocks``."""
        postings = sets.select("number", explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("number").alias("group")
        )
        frequency_window = Window.partitionBy("number").orderBy(
            desc("holders"), desc("group")
        )
        load = greatest(col("size") / self.block_shingles, lit(1 / self.block_sets))
        members = materialize(
            postings.join(
                materialize(frequencies.filter(col("holders") > 1)), "shingle"
            )
            .groupBy("number", "holders", "group")
            .count()
            .join(sets.select("number", "key", "size"), "number")
            .withColumn("from_here_on", F.sum("count").over(frequency_window))
            .filter(self._enough(col("from_here_on")))
            .select("group", "key", load.alias("load"))
            .distinct()
        )
        group_sizes = members.groupBy("group").agg(
            ceil(F.sum("load")).alias("blocks"), count("*").alias("members")
        )
        candidate_groups = MaterializedTable(
            group_sizes.filter(col("members") > 1).drop("members")
        )
        return members.join(candidate_groups.join_side, "group")

    def _connect(self, sets: DataFrame) -> DataFrame:
        """Compute connected components without comparing all pairs in large groups of near-duplicates.

        Each set is first compared within two random blocks of its group, which connects dense clusters.
        Only sets still outside the group's largest component are then compared with the whole group.
        """
        members = self._groups(sets)
        blocks = col("blocks")
        block = explode(
            array_distinct(array(assign_block(blocks, 1), assign_block(blocks, 2)))
        )
        intra_block_tiles = members.withColumn("low_block", block).withColumns(
            {"high_block": blocks, "component": col("key")}
        )
        components = connected_components(
            self._join_tiles(intra_block_tiles, sets, spanning=True)
        )

        multi_block_members = (
            members.filter(blocks > 1)
            .join(components, "key", "left")
            .withColumn("component", coalesce("component", "key"))
        )
        layouts = MaterializedTable(
            multi_block_members.groupBy("group", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("group")
            .agg(
                max_by("component", "load").alias("main"),
                ceil(F.max("load")).alias("main_blocks"),
                ceil(F.sum("load") - F.max("load")).alias("rest_blocks"),
            )
            .filter(col("rest_blocks") > 0)
        )
        if not layouts.rows:
            return components
        in_main = col("component") == col("main")
        main_blocks = col("main_blocks")
        rest_blocks = col("rest_blocks")
        cross_block_tiles = replicate_to_tiles(
            multi_block_members.join(layouts.join_side, "group"),
            when(in_main, rest_blocks + assign_block(main_blocks)).otherwise(
                assign_block(rest_blocks)
            ),
            when(in_main, rest_blocks).otherwise(rest_blocks + main_blocks),
        )
        new_edges = MaterializedTable(
            self._join_tiles(cross_block_tiles, sets, spanning=True).select(
                "left", "right"
            )
        )
        return (
            connected_components(new_edges.table.union(components))
            if new_edges.rows
            else components
        )

    def _join_tiles(
        self, tiles: DataFrame, sets: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return all edges between components in each tile, or only a spanning forest if ``spanning`` is set."""
        threshold = self._fraction
        edge_schema = pa.schema(
            {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("component")
            keys = tile["key"].to_pylist()
            shingles = tile["shingles"].combine_chunks()
            sizes = shingles.value_lengths().to_numpy()
            union_find = UnionFind(tile["component"].to_numpy())
            tokens = shingles.flatten().to_numpy().view(np.uint64)
            edges = []
            for i, j, overlap in find_similar_pairs(
                tokens, lengths_to_offsets(sizes), threshold, union_find
            ):
                (left, right), union_size = (
                    sorted((keys[i], keys[j])),
                    sizes[i] + sizes[j] - overlap,
                )
                edges.append(
                    {"left": left, "right": right, "similarity": overlap / union_size}
                )
                if spanning:
                    union_find.merge(i, j)
            return pa.Table.from_pylist(edges, edge_schema)

        tile_assignments = MaterializedTable(
            tiles.select(*TILE_KEYS, "key", "component")
        )
        tiled_sets = sets.select("key", "shingles").join(
            tile_assignments.join_side, "key"
        )
        grouped = tiled_sets.repartition(
            get_task_count(sets.sparkSession), *TILE_KEYS
        ).groupBy(*TILE_KEYS)
        return grouped.applyInArrow(
            join_tile, "left long, right long, similarity double"
        )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as the prefix trees require."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            to_python_list(words.vocabulary.cast(pa.large_binary())),
        ),
        np.uint64,
    )
    counts = np.diff(words.offsets)
    # Zero-pad each text so shingles never span texts and a short text still yields one full shingle.
    starts = words.offsets[:-1] + np.arange(len(counts)) * width
    padded = np.zeros(len(words.codes) + len(counts) * width, np.uint64)
    padded[concat_ranges(starts, counts)] = hashes[words.codes]
    rolling = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling += padded[offset : offset + len(rolling)]
        rolling *= np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(32)
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return [
        _sorted_distinct(rolling[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class UnionFind:
    """A union-find structure over a tile's members, initialized from their existing component labels."""

    def __init__(self, labels: np.ndarray):
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self._parent = first_indices[inverse].tolist()

    def find(self, member: int) -> int:
        parent = self._parent
        while parent[member] != member:
            parent[member] = parent[parent[member]]
            member = parent[member]
        return member

    def together(self, left: int | None, right: int) -> bool:
        return left is not None and self.find(left) == self.find(right)

    def merge(self, left: int, right: int) -> None:
        self._parent[self.find(right)] = self.find(left)


@dataclass
class _Node:
    """A trie node holding a run of tokens shared by all sets in its subtree, with bounds for pruning.

    ``witness`` is a representative set while all are known to be in one component, and None otherwise.
    """

    run: np.ndarray
    longest_path: int
    smallest_size: int
    witness: int | None
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class _PrefixTree:
    """A path-compressed trie of ascending tokens. Paths omit unshared tokens, so a set may be larger than its path."""

    def __init__(
        self,
        sizes: list[int],
        token_count: int,
        threshold: Fraction,
        union_find: UnionFind,
    ):
        self._sizes = sizes
        self._classes = union_find
        self._roots = {}
        self._in_probe = np.zeros(token_count, bool)
        # overlap / (a + b - overlap) >= n / d is equivalent to overlap * (n + d) >= n * (a + b).
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator

    def insert(self, member: int, path: np.ndarray) -> None:
        siblings = self._roots
        depth = 0
        size = self._sizes[member]
        while depth < len(path):
            first_token = int(path[depth])
            node = siblings.setdefault(
                first_token, _Node(path[depth:], len(path), size, member)
            )
            prefix_length = _common_prefix_length(node.run, path[depth:])
            if prefix_length < len(node.run):
                tail = replace(node, run=node.run[prefix_length:])
                node.run, node.members, node.children = (
                    node.run[:prefix_length],
                    [],
                    {int(tail.run[0]): tail},
                )
            node.longest_path, node.smallest_size = max(
                node.longest_path, len(path)
            ), min(node.smallest_size, size)
            if not self._classes.together(node.witness, member):
                node.witness = None
            siblings = node.children
            depth = depth + prefix_length
        node.members.append(member)

    def search(self, member: int, path: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the index and overlap of each stored set in another component that matches ``member``."""
        size = self._sizes[member]
        self._in_probe[path] = True
        stack = [(node, 0, 0) for node in self._roots.values()]
        while stack:
            node, depth, overlap = stack.pop()
            if self._classes.together(node.witness, member):
                continue
            depth, overlap = depth + len(node.run), overlap + int(
                np.count_nonzero(self._in_probe[node.run])
            )
            remaining = len(path) - int(path.searchsorted(node.run[-1], "right"))
            max_overlap = overlap + min(remaining, node.longest_path - depth)
            if not self._suffices(
                max_overlap,
                size + max(node.smallest_size, max_overlap + depth - overlap),
            ):
                continue
            for candidate in node.members:
                if self._suffices(
                    overlap, size + self._sizes[candidate]
                ) and not self._classes.together(candidate, member):
                    yield candidate, overlap
            stack += [(child, depth, overlap) for child in node.children.values()]
        self._in_probe[path] = False

    def _suffices(self, overlap: int, size_sum: int) -> bool:
        return overlap * self._per_overlap >= size_sum * self._per_size


def find_similar_pairs(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction, union_find: UnionFind
) -> Iterator[tuple[int, int, int]]:
    """Yield pairs of sets in different components that meet the Jaccard threshold, with their overlap.

    Set i is ``tokens[offsets[i]:offsets[i + 1]]``, sorted ascending. If the caller merges each pair's
    components before consuming the next, the result is a spanning forest and whole subtrees are pruned.
    """
    vocabulary, ranks, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[ranks] > 1
    tree = _PrefixTree(
        np.diff(offsets).tolist(), len(vocabulary), threshold, union_find
    )
    for member, path in enumerate(
        np.split(ranks[is_shared], lengths_to_offsets(is_shared)[offsets[1:-1]])
    ):
        if len(path):
            for neighbor, overlap in tree.search(member, path):
                yield neighbor, member, overlap
            tree.insert(member, path)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
