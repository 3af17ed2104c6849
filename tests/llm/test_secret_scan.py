"""Test the secret scanner on held-out findings. All credentials here are synthetic."""

import itertools
import math
import random
import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from monthwise.llm.secret_scan import (
    SecretScanner,
    common_words,
    find_candidates,
    secret_findings,
    extract_shape_features,
    generate_synthetic_findings,
)
from tests.llm.support import documents, prose, table
from tests.support import run_concurrently, read_rows

HELD_OUT_KINDS = ["base64 key", "short password", "nonce", "image"]
WORDS = [
    "your",
    "secret",
    "here",
    "change",
    "example",
    "value",
    "default",
    "handler",
    "request",
]
SCHEMA = "doc_id long, text string, path string"


def made_up_file(number):
    """Build a synthetic file row. Even IDs contain a secret; odd IDs differ only in variable name, path or value."""
    rng = random.Random(number)
    name = rng.choice(["apiKey", "password", "auth_token"])
    path = "deploy/prod.env"
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    if number % 6 == 1:
        name = rng.choice(["commit", "checksum"])
    elif number % 6 == 3:
        path = "tests/fixtures.py"
    elif number % 6 == 5:
        value = "_".join(rng.sample(WORDS, 4))
    return (
        number,
        f'{" ".join(prose(number, 5))} {name} = "{value}" {" ".join(prose(-number, 3))}',
        path,
    )


@pytest.fixture(scope="module")
def scanner(spark, tmp_path_factory):
    findings_df = find_candidates(
        table(spark, map(made_up_file, range(600)), SCHEMA), "path"
    )
    labelled_df = findings_df.withColumn(
        "is_secret", when(col("doc_id") > 5, col("doc_id") % 2 == 0)
    )
    path = str(tmp_path_factory.mktemp("scanner"))
    SecretScanner.train(labelled_df, WORDS, trees=20).save(spark, path)
    return SecretScanner.load(spark, path)


@pytest.fixture(scope="module")
def started(spark, medium_dir, tmp_path_factory):
    """Run the scans and training jobs that need only the built-in synthetic findings as labelled data."""
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    docs_df.limit(0).write.parquet(f"{empty_dir}/documents.parquet")
    findings_df = generate_synthetic_findings(docs_df).withColumn(
        "truth", col("is_secret")
    )
    dictionary = common_words(docs_df)
    is_held_out = col("kind").isin(HELD_OUT_KINDS)
    return run_concurrently(
        sample=lambda: secret_findings(spark, medium_dir).collect(),
        empty=lambda: secret_findings(spark, empty_dir).collect(),
        scanner=lambda: SecretScanner.train(findings_df, dictionary),
        unseen=lambda: SecretScanner.train(
            findings_df.filter(~is_held_out), dictionary
        ).judge(findings_df.filter(is_held_out)),
    )


def find_run_end(text, start, predicate):
    return next(
        (end for end in range(start, len(text)) if not predicate(text[end])), len(text)
    )


def reference_candidates(text):
    """Yield the spans of assigned values and long key-like strings using a character-by-character scan."""
    delimiters = " \t\"',;"
    key_chars = string.ascii_letters + string.digits + "+/_-"
    pos = 0
    while pos < len(text):
        start, min_length, terminators = pos, 16, " \t"
        if text[pos] in "=:":
            start = find_run_end(text, pos + 1, " \t".__contains__)
            min_length = 1
            terminators = delimiters
            start += text.startswith(('"', "'"), start)
            end = (
                start
                if text.startswith("//", start)
                else find_run_end(
                    text, start, lambda char: char not in delimiters + "=:"
                )
            )
        else:
            end = (
                start
                if pos and text[pos - 1] in key_chars
                else find_run_end(text, start, key_chars.__contains__)
            )
        if end - start < min_length:
            pos += 1
            continue
        padding_end = find_run_end(text, end, "=".__eq__)
        pos = (
            padding_end
            if padding_end - end <= 2
            and text[padding_end : padding_end + 1] in terminators
            else end
        )
        yield start, pos


def test_job_finds_only_assigned_tokens(started, medium_dir):
    expected = [
        (row["doc_id"], *match.span(1))
        for row in read_rows(medium_dir, "documents")
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', row["text"])
    ]
    assert sorted(row[:3] for row in started("sample")) == sorted(expected) != []
    assert started("empty") == []


def test_detects_user_chosen_passwords_and_ignores_high_entropy_non_secrets(
    spark, started
):
    secrets = [
        'password = "Summer2024!"',
        "DB_PASSWORD=correct-horse-7-battery",
        "pwd: tr0ub4",
        "ftp://jo:kiwi77@host",
    ]
    non_secrets = [
        '<img src="data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJAAAADUlEQVR42mNk">',
        "https://files.example/document/d/1BxiMVs0XRA5nFMdKvBdBZjgmUUqptlbs74Og/edit",
        'nonce="r4Nd0mB7x2Qk9LmZp3Vt8w"',
        "password_length = 12",
        "password = ${DB_PASSWORD}",
        "Note: see page 3",
    ]
    findings = (
        started("scanner")
        .scan(documents(spark, enumerate(secrets + non_secrets)))
        .collect()
    )
    assert sorted(row.doc_id for row in findings) == list(range(len(secrets)))


def test_precision_and_recall_on_held_out_kinds(started):
    outcomes = started("unseen").select("is_secret", "truth").collect()
    true_positives = outcomes.count((True, True))
    assert (
        true_positives / (true_positives + outcomes.count((True, False))) > 0.9
        and true_positives / (true_positives + outcomes.count((False, True))) > 0.8
    )


def test_candidates_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "=",
        "=",
        ":",
        " ",
        "\t",
        '"',
        "'",
        ";",
        "//",
        "é",
        "k",
        "!",
        "Ab3_dEf9",
        "x" * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    actual = (
        find_candidates(documents(spark, enumerate(texts)))
        .select("doc_id", "start", "end")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_candidates(text)
    ]


@given(st.lists(st.sampled_from([*WORDS, *"Hexample_7!"]), min_size=1).map("".join))
def test_shape_features_match_brute_force_counts(value):
    length = len(value)
    pairs = list(itertools.pairwise(value))
    word_spans = [
        span
        for span in itertools.combinations(range(length + 1), 2)
        if value[slice(*span)].lower() in WORDS
    ]
    counts = [len({pos for span in word_spans for pos in range(*span)})]
    counts += [
        sum(ord(second) - ord(first) == step for first, second in pairs)
        for step in (0, 1)
    ]
    transitions = map(
        "".join, itertools.product(["[a-z]", "[A-Z]", "[0-9]", "[_!]"], repeat=2)
    )
    counts += [
        len(re.findall(f"(?={transition})", value)) for transition in transitions
    ]
    entropy = -sum(math.log2(value.count(char) / length) for char in value) / length
    assert extract_shape_features(value, WORDS) == pytest.approx(
        [length, entropy, *(count / length for count in counts)]
    )


def test_false_positives_are_filtered_by_name_path_and_value(spark, scanner):
    files = [made_up_file(doc_id) for doc_id in range(1000, 1300)]
    findings = {
        row.doc_id: row
        for row in scanner.scan(table(spark, files, SCHEMA), "path").collect()
    }
    assert len(set(findings) ^ set(range(1000, 1300, 2))) <= 3
    assert all(
        text[findings[doc_id].start : findings[doc_id].end] == text.split('"')[1]
        for doc_id, text, _ in files
        if doc_id in findings
    )


def test_scan_handles_edge_case_rows(spark, scanner):
    _, text, path = made_up_file(2000)
    prefix = "😀 filler " * 200_000
    rows = [
        (1, None, None),
        (2, "", path),
        (None, text, path),
        (3, prefix + text, path),
        *[(4, text, path)] * 2,
    ]
    findings = (
        scanner.scan(table(spark, rows, SCHEMA), "path")
        .select("doc_id", "start")
        .collect()
    )
    start = text.index('"') + 1
    assert findings == [(None, start), (3, len(prefix) + start), (4, start), (4, start)]
    assert scanner.scan(documents(spark, [])).collect() == []


def test_candidates_are_assigned_values_and_long_key_like_strings(spark):
    text = "https://host/a pw: hunter2!x; a_rather_long_name=QUJDREVGR0g= short=abc QUJDREVGR0hJSktMTQ== db://u:pw@h"
    values = [
        row.value for row in find_candidates(documents(spark, [(1, text)])).collect()
    ]
    assert values == [
        "hunter2!x",
        "a_rather_long_name",
        "QUJDREVGR0g=",
        "abc",
        "QUJDREVGR0hJSktMTQ==",
        "pw",
    ]


def test_shape_features_for_known_values():
    length, entropy, coverage, repeat_ratio, sequential_ratio, *transitions = (
        extract_shape_features("Here1123", WORDS)
    )
    assert (length, entropy, coverage, repeat_ratio, sequential_ratio) == (
        8,
        2.5,
        0.5,
        1 / 8,
        2 / 8,
    ) and sum(transitions) == 7 / 8
    assert not any(extract_shape_features("", WORDS))


def test_common_words_counts_across_all_documents(spark):
    docs_df = documents(
        spark, [(1, "Bee ant bee x1y"), (2, None), (3, "cat of of of ant BEE")]
    )
    assert common_words(docs_df, count=2) == ["bee", "ant"]


@pytest.mark.parametrize("count", [1, 45, 500])
def test_common_words_is_exact_for_tied_or_close_frequencies(spark, count):
    word_counts = {
        f"w{first}{second}": 1 + ord(first) * ord(second) % 40
        for first in "abcdefghij"
        for second in "klmnopqrst"
    }
    docs_df = documents(
        spark,
        [
            (n, " ".join(word for word in word_counts if word_counts[word] > n))
            for n in range(40)
        ],
    )
    assert (
        common_words(docs_df, count)
        == sorted(word_counts, key=lambda word: (-word_counts[word], word))[:count]
    )


def test_common_words_is_empty_for_empty_input(spark):
    assert common_words(documents(spark, [])) == []


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="Training needs"):
        SecretScanner.train(
            find_candidates(documents(spark, [])).withColumn("is_secret", lit(True)),
            WORDS,
        )
