"""Test the pipeline end to end with injected test documents, and each stage with edge-case rows."""

import functools
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from monthwise.llm.toxicity import is_held_out, train_toxicity
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    prose,
    collect_concurrently,
    table,
)
from tests.support import read_rows

CLEAN, COPY, NEAR_COPY, TOXIC, LEAK, NULL, EMPTY, LONG, REPEATED = range(10_000, 10_009)


def write_test_corpus(output_dir, source_dir, rows):
    output_dir.mkdir()
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    extra_fields = [(name, pa.string()) for name in CONFLICTING_COLUMN_NAMES]
    schema = pa.schema(
        [*pq.read_schema(f"{source_dir}/documents.parquet"), *extra_fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_rows(medium_dir):
    """Return (doc_id, text, source) rows keyed by edge-case name. The insults are synthetic test data."""
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")
    }
    clean_texts = [
        text_by_id[row["doc_id"]]
        for row in read_rows(medium_dir, "labels")
        if not row["toxic"]
    ]
    # Use common words in reverse order so the text does not match any existing passage.
    word_counts = Counter(words := " ".join(clean_texts).split())
    long_text = " ".join(word for word in reversed(words) if word_counts[word] > 5)
    short_text = " ".join(prose(6, 60))
    duplicate_text = " ".join(prose(7, 20))
    benchmark_text = read_rows(medium_dir, "benchmark")[0]["text"]
    return {
        "all null": (None, None, None),
        "null text": (1, None, "a"),
        "empty": (2, "", "a"),
        "null id": (None, "nobody numbered this one", "a"),
        "long": (3, long_text, "a"),
        "long and toxic": (4, f"{long_text} stupid worthless idiot scum", "b"),
        "long and leaking": (5, f"{long_text} {benchmark_text}", "b"),
        "tie": (6, f"{short_text} one", "a"),
        "tied": (6, f"{short_text} two", "a"),
        "repeat": (7, duplicate_text, None),
        "repeated": (7, duplicate_text, None),
    }


@pytest.fixture(scope="module")
def staged(spark, medium_dir, odd_rows):
    """Run each stage on the edge-case rows and on empty input, training the toxicity model only once."""
    training_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_toxicity(training_df, labels_df.filter(~is_held_out()))
    runs = {}
    for name, stage in corpus_pipeline.STAGES:
        for run_name, rows in ((name, odd_rows.values()), (f"{name} of none", [])):
            docs_df = table(spark, rows, "doc_id long, text string, source string")
            runs[run_name] = functools.partial(stage, spark, docs_df, medium_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "train_toxicity", lambda *_: model)
        return collect_concurrently(**runs)


@pytest.fixture(scope="module")
def result(spark, medium_dir, tmp_path_factory):
    words = prose(0, 200)
    benchmark_text = read_rows(medium_dir, "benchmark")[0]["text"]
    injected_docs = {
        CLEAN: words,
        COPY: words,
        NEAR_COPY: [*words[:100], "changed", *words[101:]],
        # The insults are synthetic test data.
        TOXIC: [*prose(1, 300), "stupid", "worthless", "idiot", "scum"],
        LEAK: [*prose(2, 100), benchmark_text, *prose(3, 100)],
        EMPTY: [],
        LONG: prose(4, 3000),
        REPEATED: prose(5, 30),
    }
    # These rows have a null source, so they form their own group, small enough that source mixing drops none of them.
    rows = [
        {"doc_id": doc_id, "text": " ".join(doc_words)}
        for doc_id, doc_words in injected_docs.items()
    ]
    rows += [rows[-1], {"doc_id": NULL}, *read_rows(medium_dir, "documents")]
    corpora_dir = tmp_path_factory.mktemp("corpora")
    return collect_concurrently(
        planted=lambda: corpus_pipeline.run(
            spark, write_test_corpus(corpora_dir / "planted", medium_dir, rows)
        ),
        empty=lambda: corpus_pipeline.run(
            spark, write_test_corpus(corpora_dir / "empty", medium_dir, [])
        ),
    )


def test_pipeline_applies_every_stage(result):
    injected_ids = sorted(
        row.doc_id for row in result("planted") if row.doc_id >= CLEAN
    )
    assert injected_ids == sorted([CLEAN, LONG, REPEATED] * 3 + [NULL, EMPTY])


def test_token_offsets_are_contiguous_in_doc_id_order(result):
    rows = sorted(result("planted"))
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert {row.n_tokens for row in rows if row.doc_id in (NULL, EMPTY)} == {1}


def test_empty_corpus_returns_no_rows(result):
    assert result("empty") == []


@pytest.mark.parametrize(
    ("stage", "outcomes"),
    [
        ("toxicity", [{"long and toxic"}]),
        (
            "near_duplicates",
            [
                {"long and toxic", "long and leaking", "repeated", dropped}
                for dropped in ("tie", "tied")
            ],
        ),
        ("decontamination", [{"long and leaking"}]),
    ],
)
def test_filter_drops_only_targeted_rows_and_preserves_columns(
    staged, odd_rows, stage, outcomes
):
    valid_outputs = [
        Counter(
            (*row, *CONFLICTING_COLUMN_NAMES)
            for name, row in odd_rows.items()
            if name not in dropped
        )
        for dropped in outcomes
    ]
    assert any(Counter(map(tuple, staged(stage))) == rows for rows in valid_outputs)


def test_source_mixing_replicates_whole_rows_within_copy_limit(staged, odd_rows):
    row_counts = Counter(map(tuple, staged("source_mixing")))
    copies_by_case = {
        name: row_counts[*row, *CONFLICTING_COLUMN_NAMES]
        for name, row in odd_rows.items()
    }
    assert row_counts.keys() <= {
        (*row, *CONFLICTING_COLUMN_NAMES) for row in odd_rows.values()
    }
    assert [
        copies_by_case.pop(name)
        for name in ("all null", "null text", "empty", "repeat", "repeated")
    ] == [1, 1, 1, 6, 6]
    # The long texts are already split 1:2 between their sources, matching the source weights.
    assert [
        copies_by_case.pop(name)
        for name in ("long", "long and toxic", "long and leaking")
    ] == [1, 1, 1]
    assert max(copies_by_case.values()) <= 3


def test_every_edge_case_row_is_tokenized(staged, odd_rows):
    rows = sorted(staged("token_files"), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert (
        rows[2].n_tokens == rows[3].n_tokens == 1
        and rows[4].n_tokens > len(odd_rows["long"][1].split()) > 50_000
    )
    assert (
        rows[-1].ids_crc32 == rows[-2].ids_crc32
        and rows[-3].ids_crc32 != rows[-4].ids_crc32
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(staged, stage):
    assert staged(f"{stage} of none") == []
