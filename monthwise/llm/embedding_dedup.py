"""Find near-duplicate embeddings with cross-polytope LSH, then verify them by exact cosine similarity.

Identical vectors are indexed once. Candidates are prefiltered using 16-byte sketches, so a full
vector is shuffled only to buckets where it has a likely match. Oversized buckets are split into
tiles. Each pair is assigned to the first bucket it collides in, so tasks can count edges locally
and emit one row per vector rather than one per pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    first,
    forall,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from monthwise.functions.numeric import is_finite
from monthwise.llm.components import (
    TILE_KEYS,
    assign_block,
    connected_components,
    replicate_to_tiles,
    with_component_ids,
)
from monthwise.llm.frames import MaterializedTable
from monthwise.session import materialize, get_task_count

_COMPONENTS_PER_BATCH = 1 << 17
SKETCH_BITS = 128
_MIN_WIDTH = 64
_VECTORS_PER_BUCKET = 64
_CALIBRATION_PAIRS = 4000


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9 and mark each cluster's smallest id as kept."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return EmbeddingDeduplicator(threshold=0.9).components(embeddings)


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Matches vectors whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold never match. Pairs exactly at it are found with probability ``recall``,
    more similar pairs with higher probability, and identical vectors always. Null, empty and zero
    vectors never match, nor do vectors with null or non-finite elements or pairs of different lengths.
    Each row is treated as a separate vector, even if its id is null or duplicated. Other columns are
    ignored, and empty input produces an empty result. ``block_vectors`` bounds task memory and never
    affects the result.
    """

    threshold: float = 0.9
    recall: float = 0.99
    probes: int = 4
    seed: int = 42
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    block_vectors: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.probes >= 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1), with at least one probe."
            )

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component. Rows with that id are marked ``kept``.
        """
        vector = col(self.vector_col)
        all_finite = forall(
            vector, lambda x: coalesce(is_finite(x.cast("double")), lit(False))
        )
        key = when(all_finite & exists(vector, lambda x: x != 0), xxhash64(vector))
        keyed = embeddings.select(
            col(self.id_col).cast("long").alias("id"),
            key.alias("key"),
            vector.alias("vector"),
        )
        grouped = keyed.dropna(subset="key").groupBy("key")
        unique_vectors = materialize(
            grouped.agg(F.count("*").alias("copies"), first("vector").alias("vector"))
        )
        matches = materialize(self._neighbours(unique_vectors))
        duplicate_counts = unique_vectors.filter(col("copies") > 1).select(
            "key", (col("copies") - 1).alias("links")
        )
        edge_counts = matches.select("key", "links").unionByName(duplicate_counts)
        degrees = MaterializedTable(
            edge_counts.groupBy("key").agg(F.sum("links").alias("links"))
        )
        with_degrees = materialize(keyed.drop("vector")).join(
            degrees.join_side, "key", "left"
        )
        components = connected_components(
            matches.select(col("key").alias("left"), col("root").alias("right"))
        )
        return with_component_ids(with_degrees, components).select(
            col("id").alias(self.id_col),
            coalesce("links", lit(0)).alias("n_links"),
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )

    def _neighbours(self, unique_vectors: DataFrame) -> DataFrame:
        """Return the edge count and local component ``root`` of each matched vector in each tile."""
        num_vectors, dimension = unique_vectors.agg(
            F.count("*"), F.max(size("vector"))
        ).first()
        lsh = CrossPolytopeHash.tuned(
            num_vectors,
            dimension or 1,
            self.threshold,
            self.recall,
            self.probes,
            self.seed,
        )
        threshold = self.threshold
        radius = sketch_radius(self.threshold)
        num_partitions = get_task_count(unique_vectors.sparkSession)
        index = materialize(_hash_vectors(unique_vectors, lsh))

        entries = index.select(
            "key", "sketch", posexplode("buckets").alias("probe", "group")
        )
        block_counts = entries.groupBy("group").agg(
            ceil(F.count("*") / self.block_vectors).alias("blocks")
        )
        oversized = MaterializedTable(block_counts.filter(col("blocks") > 1))
        num_blocks = coalesce("blocks", lit(1))
        tiled = replicate_to_tiles(
            entries.join(oversized.join_side, "group", "left"),
            assign_block(num_blocks),
            num_blocks,
        )
        tile_entries = tiled.select(
            *TILE_KEYS,
            "block",
            (col("probe") % self.probes == 0).alias("at_home"),
            "key",
            "sketch",
        )
        candidates = materialize(
            tile_entries.repartition(num_partitions, *TILE_KEYS)
            .groupBy(*TILE_KEYS)
            .applyInArrow(
                lambda tile: _filter_by_sketch(tile, radius),
                tile_entries.drop("sketch").schema,
            )
        )
        return (
            candidates.join(index.select("key", "buckets"), "key")
            .join(unique_vectors, "key")
            .repartition(num_partitions, *TILE_KEYS)
            .groupBy(*TILE_KEYS)
            .applyInArrow(
                lambda tile: _verify_candidates(tile, lsh, threshold),
                "key long, links long, root long",
            )
        )


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes a vector to the nearest vertex +/-e_i after pseudo-random rotations (Andoni et al., 2015).

    Each of the ``tables`` concatenates enough polytope hashes to produce ``bits`` bits. A vector
    probes its home bucket plus the ``probes`` - 1 next closest buckets (multi-probe LSH).
    """

    width: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        count: int,
        dimension: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose enough bits to keep buckets small for ``count`` vectors, and enough tables to reach ``recall``.

        A pair's collision probability depends only on its angle, so it is estimated from random pairs
        exactly at the threshold. More similar pairs have higher recall, regardless of data distribution or size.
        """
        width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        single_table = cls(
            width,
            max(count // _VECTORS_PER_BUCKET, 4 * probes).bit_length(),
            1,
            probes,
            seed,
        )
        base, noise = np.random.default_rng(seed).standard_normal(
            (2, _CALIBRATION_PAIRS, width), np.float32
        )
        base = normalize_rows(base)
        orthogonal = normalize_rows(
            noise - base * (base * noise).sum(axis=1, keepdims=True)
        )
        left, right = (
            single_table.buckets(side)[:, 0]
            for side in (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        )
        miss_rate = 1 - np.mean(
            probes_home_bucket(left, right) | probes_home_bucket(right, left)
        )
        if miss_rate == 1:
            raise ValueError(
                f"A cosine of {cosine} is too low to be found by hashing among {count} vectors."
            )
        return replace(
            single_table,
            tables=(
                math.ceil(math.log(1 - recall) / math.log(miss_rate))
                if miss_rate
                else 1
            ),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids by (vector, table, probe). Probe 0 is the home bucket, and tables never share ids."""
        max_bits = self.width.bit_length()
        polytope_bits = [
            min(max_bits, self.bits - offset)
            for offset in range(0, self.bits, max_bits)
        ]
        return np.stack(
            [
                self._probe(vectors, table_idx, polytope_bits)
                for table_idx in range(self.tables)
            ],
            axis=1,
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Pack the signs of the rotated coordinates into two 64-bit words.

        Each bit differs between two vectors with probability angle / pi.
        """
        rotations = [
            self._rotate(vectors, (0, i))
            for i in range(math.ceil(SKETCH_BITS / self.width))
        ]
        return np.ascontiguousarray(
            np.packbits(np.hstack(rotations)[:, :SKETCH_BITS] > 0, axis=1)
        ).view(np.int64)

    def _probe(
        self, vectors: np.ndarray, table_idx: int, polytope_bits: list[int]
    ) -> np.ndarray:
        num_vectors = len(vectors)
        buckets = np.full((num_vectors, 1), table_idx)
        costs = np.zeros((num_vectors, 1), np.float32)
        for polytope_idx, bits in enumerate(polytope_bits):
            rotated = self._rotate(vectors, (table_idx + 1, polytope_idx))[
                :, : 1 << bits - 1
            ]
            scores = np.hstack([rotated, -rotated])
            vertices, gaps = self._lowest(scores.max(axis=1, keepdims=True) - scores)
            best_idx, costs = self._lowest(
                (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            )
            combined = (buckets[:, :, None] << bits | vertices[:, None]).reshape(
                num_vectors, -1
            )
            buckets = np.take_along_axis(combined, best_idx, 1)
        return buckets

    def _lowest(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of each row's ``probes`` lowest costs, in ascending order."""
        rows = np.arange(len(costs))
        remaining = costs.copy()
        indices = []
        for _ in range(min(self.probes, costs.shape[1])):
            indices.append(remaining.argmin(axis=1))
            remaining[rows, indices[-1]] = np.inf
        indices = np.stack(indices, axis=1)
        return indices, np.take_along_axis(costs, indices, 1)

    def _rotate(self, vectors: np.ndarray, rotation_id: tuple[int, int]) -> np.ndarray:
        """Apply three rounds of random sign flips, each followed by a fast Walsh-Hadamard transform."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        for signs in np.random.default_rng([self.seed, *rotation_id]).choice(
            [-1.0, 1.0], (3, self.width, 1)
        ):
            columns *= (signs / math.sqrt(self.width)).astype(np.float32)
            for level in range(self.width.bit_length() - 1):
                halves = columns.reshape(1 << level, 2, -1)
                halves[:, 0], halves[:, 1] = (
                    halves[:, 0] + halves[:, 1],
                    halves[:, 0] - halves[:, 1],
                )
        return columns.T


def probes_home_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    """Check, for each pair of probe lists in one hash table, whether the query probes the target's home bucket."""
    return (query_buckets == target_buckets[:, :1]).any(axis=1)


def sketch_radius(cosine: float) -> int:
    """Return a Hamming radius four standard deviations above the expected sketch distance at this cosine."""
    flip_prob = math.acos(cosine) / math.pi
    return (
        math.ceil(
            SKETCH_BITS * flip_prob
            + 4 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        )
        + 1
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(unique_vectors: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _COMPONENTS_PER_BATCH // lsh.width)
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, batch.num_rows, chunk_size)
            ):
                vectors, _ = _to_padded_matrix(chunk["vector"])
                buckets = _to_list_array(lsh.buckets(vectors))
                sketches = _to_list_array(lsh.sketches(vectors))
                yield pa.record_batch(
                    {"key": chunk["key"], "buckets": buckets, "sketch": sketches}
                )

    return unique_vectors.select("key", "vector").mapInArrow(
        hash_batches, "key long, buckets array<long>, sketch array<long>"
    )


def _filter_by_sketch(tile: pa.Table, radius: int) -> pa.Table:
    """Keep entries that belong to a candidate pair whose sketches are within Hamming distance ``radius``."""
    home_idx, pair_mask = _candidate_pairs(tile)
    words = _rows(tile["sketch"]).view(np.uint64).T
    within_radius = pair_mask & (
        sum(np.bitwise_count(word[:, None] ^ word[home_idx]) for word in words)
        <= radius
    )
    keep_mask = within_radius.any(axis=1)
    keep_mask[home_idx] |= within_radius.any(axis=0)
    return tile.drop_columns("sketch").filter(keep_mask)


def _verify_candidates(
    tile: pa.Table, lsh: CrossPolytopeHash, threshold: float
) -> pa.Table:
    home_idx, pair_mask = _candidate_pairs(tile)
    vectors, lengths = _to_padded_matrix(tile["vector"].combine_chunks())
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = vectors @ vectors[home_idx].T / np.outer(norms, norms[home_idx])
    queries, targets = np.nonzero(
        pair_mask & (cosines >= threshold) & (lengths[:, None] == lengths[home_idx])
    )
    targets = home_idx[targets]

    keys = tile["key"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    buckets = _rows(tile["buckets"]).reshape(len(keys), lsh.tables, -1).swapaxes(0, 1)
    table_idx = tile["group"][0].as_py() >> lsh.bits
    for prev_table in buckets[:table_idx]:
        is_new = ~(
            probes_home_bucket(prev_table[queries], prev_table[targets])
            | probes_home_bucket(prev_table[targets], prev_table[queries])
        )
        queries = queries[is_new]
        targets = targets[is_new]
    # If two vectors probe each other's home bucket, count the pair once, with the smaller key as the query.
    keep_mask = (keys[queries] < keys[targets]) | ~probes_home_bucket(
        buckets[table_idx][targets], buckets[table_idx][queries]
    )
    src = np.append(queries[keep_mask], targets[keep_mask])
    dst = np.append(targets[keep_mask], queries[keep_mask])
    degrees = np.bincount(src, copy_counts[dst], len(keys)).astype(np.int64)
    return pa.table(
        {"key": keys, "links": degrees, "root": keys[_roots(len(keys), src, dst)]}
    ).filter(degrees > 0)


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries in their home bucket and a mask of the (entry, home entry) pairs to compare."""
    home_idx = np.flatnonzero(tile["at_home"].to_numpy())
    blocks = tile["block"].to_numpy()
    sides = (
        np.arange(len(blocks))
        if tile["low_block"][0] == tile["high_block"][0]
        else blocks
    )
    return home_idx, sides[:, None] != sides[home_idx]


def _roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component. Edges must be listed in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _to_padded_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded vectors and their lengths. Rows are scaled losslessly by powers of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _rows(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows[0].size, rows.ravel()
    )
