"""Test collocation mining against a brute-force reference, and the job against its SQL specification."""

import random
import re
import string
from collections import Counter

import pytest

from monthwise.llm import collocations
from monthwise.llm.collocations import PhraseMiner, top_collocations
from monthwise.session import create_small_df
from tests.llm.support import assert_matches_sql_spec, collect_concurrently, table

SCHEMA = "lang string, text string"


def reference_collocations(rows, miner, top_k):
    counts = Counter()
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for lang, text in rows:
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(ascii_lower)):
            words = re.findall("[^ \t]+", segment)
            spans = [
                (i, j)
                for i in range(len(words))
                for j in range(i, min(i + miner.max_words, len(words)) + 1)
            ]
            counts.update(
                ("und" if lang is None else lang, *words[i:j]) for i, j in spans
            )
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key) > 2 and freq >= miner.min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), freq in candidates.items()
        for subphrase in {
            (lang, *words[i:j])
            for j in range(len(words) + 1)
            for i in range(j)
            if j - i < len(words)
        }
        if 100 * freq >= miner.subsumed_percent * counts[subphrase]
    }
    scored, ranks = [], Counter()
    for lang, *words in candidates.keys() - subsumed:
        freq = counts[lang, *words]
        splits = [
            (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, k, left, right = min(
            (10**6 * freq * freq // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append(
            (lang, " ".join(words), freq, left, right, counts[lang,], score, k)
        )
    for lang, *fields in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *fields


def random_text(seed, num_words):
    """Generate text with shared word prefixes and characters that sort before space. A third of the draws are 'the'."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "ab",
        "a\x01",
        "\0",
        "É",
        "é",
        "￮",
        "😀",
        "b c",
        "new york",
        "san jose bay",
        *["the"] * 6,
    ]
    separators = [*" " * 20, "  ", "\t", ". ", ",", "\r\n", "\v", "?!"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(num_words))


ROWS = [
    (lang, random_text(seed, 40))
    for seed in range(60)
    for lang in [["en", "de", None, "und", ""][seed % 5]]
]
ROWS += [
    ("en", None),
    (None, ""),
    ("fr", " .. "),
    *[("it", "la la la la la")] * 3,
    ("long", random_text(0, 400_000)),
]
MINERS = {
    "usual": (PhraseMiner(min_count=3), 2000),
    "few": (PhraseMiner(min_count=2), 7),
    "longer": (PhraseMiner(max_words=4, min_count=4, subsumed_percent=80), 2000),
}


class PrecountedCorpusStub(PhraseMiner):
    """Stub that takes precomputed counts to simulate a corpus of trillions of words."""

    def counts(self, docs):
        return docs


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    many_partitions_spark = spark.newSession()
    many_partitions_spark.conf.set("spark.sql.shuffle.partitions", "37")
    large_counts = [
        ("en", "", 10**15),
        ("en", "a", 10**14 + 1),
        ("en", "b", 10**14),
        ("en", "a b", 10**14),
    ]

    def make_builder(name):
        miner, top_k = MINERS[name]
        return lambda: miner.top(
            table(many_partitions_spark if name == "few" else spark, ROWS, SCHEMA),
            top_k,
        )

    return collect_concurrently(
        **{name: make_builder(name) for name in MINERS},
        empty=lambda: PhraseMiner().top(table(spark, [], SCHEMA), 5),
        wordless=lambda: PhraseMiner(min_count=1).top(
            table(spark, [("en", None), ("en", "one")], SCHEMA), 5
        ),
        huge=lambda: PrecountedCorpusStub().collocations(
            create_small_df(spark, large_counts, "lang string, phrase string, a long")
        ),
        job=lambda: top_collocations(spark, medium_dir),
    )


@pytest.mark.parametrize("name", MINERS)
def test_top_phrases_match_reference(result, name):
    assert (
        sorted(result(name)) == list(reference_collocations(ROWS, *MINERS[name])) != []
    )


def test_multi_pass_repartitioning_matches_reference(spark, monkeypatch):
    # With a maximum fan-out of three, an eight-way split takes two extra passes.
    monkeypatch.setattr(collocations, "_FAN_OUT", 3)
    monkeypatch.setattr(
        collocations,
        "_LOT_BYTES",
        sum(len((text or "").encode()) for _, text in ROWS) // (3 * 7),
    )
    miner, top_k = MINERS["usual"]
    assert sorted(miner.top(table(spark, ROWS, SCHEMA), top_k).collect()) == list(
        reference_collocations(ROWS, miner, top_k)
    )


def test_input_without_phrases_returns_no_rows(result):
    assert result("empty") == result("wordless") == []


def test_scores_are_exact_beyond_64_bits(result):
    assert [(row.phrase, row.n, row.score) for row in result("huge")] == [
        ("a b", 10**15, 999_999)
    ]


def test_job_matches_sql_spec(result, medium_dir):
    assert_matches_sql_spec(result("job"), medium_dir, "top_collocations")
