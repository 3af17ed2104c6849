"""Test cross-polytope LSH deduplication against brute-force pairwise cosine similarity."""

import itertools
import math

import numpy as np
import pytest

from monthwise.llm.embedding_dedup import (
    CrossPolytopeHash,
    EmbeddingDeduplicator,
    embedding_components,
    probes_home_bucket,
    normalize_rows,
)
from tests.llm.support import (
    reachable_sets,
    sorted_row_reprs,
    collect_concurrently,
    min_non_null,
    table,
    without_broadcasts,
)
from tests.support import read_rows


def make_similar_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    centres = normalize_rows(rng.normal(size=(80, 48)))
    dense_cluster = make_similar_vectors(np.tile(centres[0], (60, 1)), 0.995, rng)
    variants = [
        centres[1] * 1e200,
        centres[1] * 1e-200,
        -centres[1],
        np.append(centres[1], 0.0),
    ]
    vectors = [
        vector.tolist()
        for vector in (
            *centres,
            *make_similar_vectors(centres[:30], 0.98, rng),
            *dense_cluster,
            *variants,
        )
    ]
    vectors += [vectors[2]] * 40
    vectors += [
        None,
        [],
        [0.0] * 48,
        *([invalid, *vectors[3][1:]] for invalid in (None, math.nan, math.inf)),
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[50], (None, vectors[51]), (None, None)]


ROWS = make_edge_case_vectors()


def brute_force_dedup(rows):
    unit_vectors = {
        i: normalize_rows(np.array([vector]) / max(map(abs, vector)))[0]
        for i, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    pairs = itertools.permutations(unit_vectors.items(), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= 0.9]
    min_ids = [
        min_non_null(rows[j][0] for j in component)
        for component in reachable_sets(len(rows), edges)
    ]
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows)).tolist()
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for (vec_id, _), degree, min_id in zip(rows, degrees, min_ids)
    ]


@pytest.fixture(scope="module")
def result(spark, small_dir):
    def make_embeddings(session, rows):
        return table(session, rows, "vec_id long, embedding array<double>")

    rng = np.random.default_rng(1)
    anchors = normalize_rows(rng.normal(size=(600, 100)))
    borderline = np.vstack(
        [
            anchors,
            make_similar_vectors(anchors[:300], 0.9 + 1e-9, rng),
            make_similar_vectors(anchors[300:], 0.9 - 1e-9, rng),
        ]
    )
    return collect_concurrently(
        whole=lambda: EmbeddingDeduplicator().components(make_embeddings(spark, ROWS)),
        tiled=lambda: EmbeddingDeduplicator(block_vectors=24).components(
            make_embeddings(without_broadcasts(spark), ROWS)
        ),
        borderline=lambda: EmbeddingDeduplicator().components(
            make_embeddings(spark, enumerate(borderline.tolist()))
        ),
        empty=lambda: EmbeddingDeduplicator().components(make_embeddings(spark, [])),
        sample=lambda: embedding_components(spark, small_dir),
    )


@pytest.mark.parametrize("layout", ["whole", "tiled"])
def test_each_near_duplicate_pair_is_counted_once(result, layout):
    assert sorted_row_reprs(result(layout)) == sorted_row_reprs(brute_force_dedup(ROWS))


def test_finds_pairs_just_above_threshold_and_none_below(result):
    degrees = [row.n_links for row in sorted(result("borderline"))]
    assert (
        np.mean(degrees[:300]) >= 0.97
        and max(degrees) == 1
        and not any(degrees[300:600])
    )


def test_empty_table_has_no_components(result):
    assert result("empty") == []


def test_job_matches_brute_force(result, small_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(small_dir, "embeddings")
    ]
    assert sorted_row_reprs(result("sample")) == sorted_row_reprs(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("count", [10**3, 10**6, 10**9])
def test_recall_holds_across_corpus_sizes(count):
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash.tuned(count, 64, 0.9, 0.99, probes=4, seed=1)
    vectors = normalize_rows(rng.normal(size=(1000, 64)))
    left_buckets, right_buckets = (
        lsh.buckets(side).swapaxes(0, 1)
        for side in (vectors, make_similar_vectors(vectors, 0.9, rng))
    )
    is_candidate = np.any(
        [
            probes_home_bucket(a, b) | probes_home_bucket(b, a)
            for a, b in zip(left_buckets, right_buckets)
        ],
        axis=0,
    )
    assert is_candidate.mean() >= 0.975 and count / 2**lsh.bits <= 64
