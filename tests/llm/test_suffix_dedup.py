"""Test substring deduplication against a brute-force count of all byte windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthwise.llm.suffix_dedup import (
    SuffixDeduplicator,
    repeated_passage_removal,
    sort_suffixes,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sorted_row_reprs,
    prose,
    collect_concurrently,
    without_broadcasts,
)
from tests.support import read_rows


def brute_force_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(actual, rows, window):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted_row_reprs(actual) == sorted_row_reprs(brute_force_dedup(rows, window))


def random_text(seed, length):
    return "".join(random.Random(seed).choices("abcdefghij ", k=length))


LONG_TEXT = random_text(1, 600_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            "short",
            "short",
            "a" * 199,
            "b" * 200,
            "c" * 201,
            "xy" * 3000,
            "é" * 150 + "!",
            "\0" * 450,
        ]
    ),
    *(
        (10 + size, f"{delimiter}{random_text(size, size)}{delimiter}")
        for size in (199, 200, 201)
        for delimiter in "<>"
    ),
    # Neither passage counts as a duplicate: one is split across two documents, the other only repeats after removal.
    *enumerate(
        [random_text(2, 300), random_text(2, 300)[:150], random_text(2, 300)[150:]], 20
    ),
    *enumerate(
        [
            random_text(3, 240),
            f"{random_text(3, 240)[:120]}{'-' * 300}{random_text(3, 240)[120:]}",
        ],
        30,
    ),
    *enumerate(
        [
            f"{random_text(4, 250)}#{random_text(4, 250)}",
            random_text(5, 200) + random_text(6, 200),
            random_text(5, 200),
        ],
        40,
    ),
    *[
        (None, random_text(6, 200)),
        (50, random_text(7, 400)),
        (50, random_text(7, 400)),
        (50, random_text(8, 400)),
    ],
    *enumerate([LONG_TEXT, LONG_TEXT[262_000:262_300], LONG_TEXT[-200:]], 60),
]
# Most of these documents share a substring, each with different surrounding text.
SHARED_SUBSTRING_ROWS = [
    (n, " ".join([*prose(n, n % 9), random_text(9, 30 + n % 40), *prose(-n, 8)]))
    for n in range(150)
]
TWO_LETTER_ROWS = [(n, "".join(random.Random(n).choices("ab", k=n))) for n in range(90)]


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    no_broadcast_spark = without_broadcasts(spark)
    return collect_concurrently(
        odd=lambda: SuffixDeduplicator().cut(documents(spark, EDGE_CASE_ROWS)),
        crowd=lambda: SuffixDeduplicator(40, bucket_pieces=3).cut(
            documents(no_broadcast_spark, SHARED_SUBSTRING_ROWS)
        ),
        binary=lambda: SuffixDeduplicator(17, bucket_pieces=8).cut(
            documents(spark, TWO_LETTER_ROWS)
        ),
        empty=lambda: SuffixDeduplicator().cut(documents(spark, [])),
        texts=lambda: SuffixDeduplicator(8).deduplicate(
            documents(spark, [(1, "aé-twice-üb"), (2, "c©-twice-ö"), (3, None)])
        ),
        job=lambda: repeated_passage_removal(spark, medium_dir),
    )


@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9]), max_size=40).map(b"".join),
    st.integers(1, 30),
)
def test_suffixes_are_sorted_and_grouped_to_given_depth(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    sorted_starts, group_ids = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth
    )
    windows = [data[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == list(starts) and windows == sorted(windows)
    assert group_ids.tolist() == [
        sorted(set(windows)).index(window) for window in windows
    ]


@pytest.mark.parametrize(
    ("name", "rows", "window"),
    [
        ("odd", EDGE_CASE_ROWS, 200),
        ("crowd", SHARED_SUBSTRING_ROWS, 40),
        ("binary", TWO_LETTER_ROWS, 17),
    ],
)
def test_removes_exactly_the_duplicate_windows(result, name, rows, window):
    assert_matches_brute_force(result(name), rows, window)
    assert {bool(row.spans) for row in result(name)} == {False, True}


def test_empty_input_returns_no_rows(result):
    assert result("empty") == []


def test_deduplicate_respects_character_boundaries_and_preserves_columns(result):
    assert sorted(result("texts")) == [
        (1, "ab", *CONFLICTING_COLUMN_NAMES),
        (2, "c", *CONFLICTING_COLUMN_NAMES),
        (3, None, *CONFLICTING_COLUMN_NAMES),
    ]


def test_job_hashes_deduplicated_text(result, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(rows, 200)
    ]
    assert sorted(result("job")) == sorted(expected)
