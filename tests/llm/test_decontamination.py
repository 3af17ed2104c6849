"""Test the q-gram filter and banded alignment against a full edit-distance computation."""

import functools
import itertools
import random
import re

import numpy as np
import pytest

from monthwise.llm.decontamination import Decontaminator, benchmark_contamination
from monthwise.session import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sorted_row_reprs,
    prose,
    collect_concurrently,
    min_non_null,
    without_broadcasts,
)
from tests.support import read_rows

ITEMS = [
    (item_id, " ".join(prose(item_id, num_words)))
    for item_id, num_words in enumerate([7, 12, 17, 45])
]
BENCHMARK = [
    *ITEMS,
    ITEMS[0],
    (8, ITEMS[1][1]),
    (9, "too short"),
    (10, None),
    (11, ""),
    (None, "ab " * 14),
]


def corrupt_text(text, num_edits, rng):
    """Apply random character deletions, substitutions and insertions to create synthetic noisy text."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice([[], ["7"], [chars[pos], "7"]])
    return "".join(chars)


def make_edge_case_corpus():
    rng, texts = random.Random(0), []
    for i in range(120):
        item = ITEMS[i % 4][1]
        context = [
            " ".join(prose(100 + 2 * i + side, rng.randrange(8))) for side in (0, 1)
        ]
        texts.append(
            corrupt_text(item, rng.randrange(len(item) // 5), rng).join(context)
        )
    item = ITEMS[2][1]
    texts += [
        None,
        "",
        item[:50],
        item[50:],
        item[5:],
        item[:-5],
        item.upper().replace(" ", " |\n"),
        "ab " * 3000,
    ]
    texts += ["too short", ITEMS[3][1][45:170]]
    return [
        *enumerate(texts),
        (None, item),
        (None, "clean"),
        (500, item),
        (500, item),
        (500, "clean"),
    ]


ROWS = make_edge_case_corpus()
LONG_PREFIX = "😀 " + " ".join(prose(99, 250_000)) + "?!  "


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower())


@functools.cache
def fewest_edits(item, text):
    """Return the minimum edit distance of any passage of ``item`` found in ``text``, or None if none matches.

    Checks every offset and every length from 75 characters (or the whole item, if shorter).
    A passage matches if its edit distance is at most 10% of its length.
    """
    item_codes, text_codes = (
        np.array([ord(char) for char in value], int) for value in (item, text)
    )
    min_length = min(len(item), 75)
    positions = np.arange(len(text) + 1)
    match_distances = []
    dp = np.zeros((len(item) - min_length + 1, len(text) + 1), int)
    for length in range(1, len(item) + 1):
        dp = dp[: len(item) - length + 1]
        mismatches = text_codes != item_codes[length - 1 : length - 1 + len(dp), None]
        dp = np.hstack(
            [dp[:, :1] + 1, np.minimum(dp[:, 1:] + 1, dp[:, :-1] + mismatches)]
        )
        dp = np.minimum.accumulate(dp - positions, axis=1) + positions
        edits = int(dp.min())
        if edits > len(item) // 10:
            break
        if length >= min_length and edits <= length // 10:
            match_distances.append(edits)
    return min_non_null(match_distances)


def leaked_items(text):
    items = {item_id: normalize_text(item).strip() for item_id, item in BENCHMARK}
    edits_by_item = {
        item_id: fewest_edits(item, normalize_text(text))
        for item_id, item in items.items()
        if item
    }
    return {
        item_id: edits for item_id, edits in edits_by_item.items() if edits is not None
    }


def reported_edits(spark, texts):
    benchmark = create_small_df(spark, BENCHMARK, "item_id long, text string")
    report = Decontaminator().report(documents(spark, enumerate(texts)), benchmark)
    return [row.edits for row in report.orderBy("doc_id").collect()]


def embed_in_prose(quote, seed):
    return " ".join(
        [*prose(1000 + seed, seed % 7), quote, *prose(5000 + seed, seed % 5)]
    )


@pytest.fixture(scope="module")
def expected():
    return [leaked_items(text) for _, text in ROWS]


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    def make_benchmark(session, rows=BENCHMARK):
        return create_small_df(session, rows, "item_id long, text string")

    no_broadcast_spark = without_broadcasts(spark)
    decontaminator = Decontaminator()
    sharded_decontaminator = Decontaminator(index_chars=100, block_bytes=1)
    rows_with_long_doc = [(600, LONG_PREFIX + ITEMS[3][1]), *ROWS]
    return collect_concurrently(
        one_index=lambda: decontaminator.report(
            documents(spark, ROWS), make_benchmark(spark)
        ),
        three_indexes=lambda: Decontaminator(index_chars=400).report(
            documents(no_broadcast_spark, ROWS), make_benchmark(no_broadcast_spark)
        ),
        kept=lambda: decontaminator.decontaminate(
            documents(spark, ROWS), make_benchmark(spark)
        ),
        long=lambda: decontaminator.leaks(
            documents(spark, [(1, LONG_PREFIX + ITEMS[3][1] + ".")]),
            make_benchmark(spark),
        ),
        stretches=lambda: decontaminator.leaks(
            documents(spark, rows_with_long_doc), make_benchmark(spark)
        ),
        piecemeal=lambda: sharded_decontaminator.leaks(
            documents(no_broadcast_spark, rows_with_long_doc[::-1]).coalesce(1),
            make_benchmark(no_broadcast_spark),
        ),
        no_items=lambda: decontaminator.report(
            documents(spark, ROWS), make_benchmark(spark, [])
        ),
        no_documents=lambda: decontaminator.report(
            documents(spark, []), make_benchmark(spark)
        ),
        sample=lambda: benchmark_contamination(spark, medium_dir),
    )


@pytest.mark.parametrize("layout", ["one_index", "three_indexes"])
def test_qgram_filter_has_no_false_negatives(result, expected, layout):
    expected_rows = [
        (
            doc_id,
            bool(matches),
            len(matches),
            min_non_null(matches),
            min_non_null(matches.values()),
        )
        for (doc_id, _), matches in zip(ROWS, expected)
    ]
    assert sorted_row_reprs(result(layout)) == sorted_row_reprs(expected_rows)
    assert 0.3 < np.mean([bool(matches) for matches in expected]) < 0.8


def test_exact_quotes_are_found_at_every_offset(spark):
    item = ITEMS[3][1]
    quotes = [
        item[offset : offset + length]
        for length in (75, 100)
        for offset in range(len(item) - length + 1)
    ]
    assert reported_edits(
        spark, [embed_in_prose(quote, seed) for seed, quote in enumerate(quotes)]
    ) == [0] * len(quotes)


def test_edited_partial_quotes_match_brute_force(spark):
    rng = random.Random(1)
    item = ITEMS[3][1]
    texts = []
    for seed in range(150):
        length = rng.randrange(55, 160)
        offset = rng.randrange(len(item) - length + 1)
        texts.append(
            embed_in_prose(
                corrupt_text(
                    item[offset : offset + length], rng.randrange(length // 5), rng
                ),
                seed,
            )
        )
    expected = [min_non_null(leaked_items(text).values()) for text in texts]
    assert reported_edits(spark, texts) == expected
    assert 30 < expected.count(None) < 120


def test_long_quote_matches_when_shorter_passages_exceed_edit_budget(spark):
    texts = []
    for length, edits in [(100, 10), (140, 14), (140, 15)]:
        # Put all the synthetic edits in the middle of the quote.
        chars = list(ITEMS[3][1][25 : 25 + length])
        chars[(length - edits) // 2 : (length + edits) // 2] = "7" * edits
        texts.append("".join(chars))
    assert reported_edits(spark, texts) == [10, 14, None]


def test_items_of_any_length_are_found_within_their_edit_budget(spark):
    rng = random.Random(2)
    items = [
        "What is the capital?",
        "Ж",
        "Жy",
        "Жyz",
        *(" ".join(prose(200 + n, 20))[:n] for n in range(4, 42)),
    ]
    quotes = [
        corrupt_text(item, edits, rng)
        for item in items
        for edits in range(len(item) // 8 + 1)
    ]
    texts = [embed_in_prose(quote, seed) for seed, quote in enumerate(quotes)]
    benchmark = create_small_df(spark, enumerate(items), "item_id long, text string")
    leaks = Decontaminator().leaks(documents(spark, enumerate(texts)), benchmark)
    pairs = itertools.product(enumerate(texts), enumerate(items))
    distances = [
        (
            doc_id,
            item_id,
            fewest_edits(normalize_text(item).strip(), normalize_text(text)),
        )
        for (doc_id, text), (item_id, item) in pairs
    ]
    expected = [row for row in distances if row[2] is not None]
    assert sorted(leaks.groupBy("doc_id", "item_id").min("edits").collect()) == expected
    assert {item_id for _, item_id, edits in expected if not edits} == set(
        range(len(items))
    )


def test_keeps_clean_rows_with_all_columns(result, expected):
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, matches in zip(ROWS, expected)
        if not matches
    ]
    assert sorted_row_reprs(result("kept")) == sorted_row_reprs(clean_rows)


def test_locates_leak_at_end_of_long_document(result):
    assert result("long") == [
        (1, 3, len(LONG_PREFIX), len(LONG_PREFIX) + len(ITEMS[3][1]), 0)
    ]


def test_leak_spans_are_independent_of_shard_and_block_size(result):
    assert sorted_row_reprs(result("piecemeal")) == sorted_row_reprs(
        result("stretches")
    )
    assert (600, 3, len(LONG_PREFIX), len(LONG_PREFIX) + len(ITEMS[3][1]), 0) in result(
        "piecemeal"
    )


def test_documents_are_scanned_once_with_multiple_shards(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, ROWS).coalesce(2)
    benchmark = create_small_df(spark, BENCHMARK, "item_id long, text string")
    assert (
        Decontaminator(index_chars=200)
        .leaks(docs.mapInArrow(count_rows, docs.schema), benchmark)
        .count()
    )
    assert rows_read.value == len(ROWS)


def test_empty_tables(result):
    assert result("no_documents") == []
    assert [row.contaminated for row in result("no_items")] == [False] * len(ROWS)


def test_job_flags_documents_quoting_benchmark_items(result, medium_dir):
    items = [
        normalize_text(row["text"].upper()).strip()
        for row in read_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"].upper())
        for row in read_rows(medium_dir, "documents")
    }
    snippets = [snippet for item in items for snippet in (item[:40], item[-40:])]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(snippet in text for snippet in snippets)
    }
    assert (
        {row.doc_id for row in result("sample") if row.contaminated}
        == expected_ids
        != set()
    )


def test_rejects_qgrams_too_long_for_edit_budget():
    with pytest.raises(ValueError, match="q-gram"):
        Decontaminator(q=12)
