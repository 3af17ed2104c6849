"""Test source mixing targets against iterative redistribution and sampling rates against their defining equations."""

import math
import random
from collections import Counter

import pytest

from monthwise.llm.mixing import SOURCE_MIX, SourceMix, source_mix_plan
from monthwise.session import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    sorted_row_reprs,
    collect_concurrently,
    table,
    without_broadcasts,
)
from tests.support import group_rows, read_rows


def make_edge_case_corpus():
    rng, records = random.Random(0), []
    for source, count in {
        "Hot": 300,
        "b": 60,
        "é": 40,
        "": 50,
        "tiny": 2,
        None: 70,
    }.items():
        records += [
            ("w " * int(rng.lognormvariate(3, 1)), source) for _ in range(count)
        ]
    records += [("one and\x0bthe\nsame\u00a0text " * 5, "Hot")] * 250 + [
        ("w " * 20_000, "Hot")
    ]
    records += [(None, "b"), ("", "b"), (" \t", "wordless"), (None, "wordless")]
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


ROWS = make_edge_case_corpus()
DUPLICATE_ROWS = [
    (None if i % 9 == 0 else i, f"{i} " * 4, "ab"[i % 2]) for i in range(300)
] * 2


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in weights if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def group_by_source(plan, rows):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: count_words(text) for doc_id, text, _ in rows
    }
    groups = group_rows(
        ({**row.asDict(), "source": source_by_id[row.doc_id]} for row in plan), "source"
    )
    return {source: source_rows for (source,), source_rows in groups.items()}


@pytest.fixture(scope="module")
def result(spark, medium_dir):
    def create_docs_df(session, rows):
        return table(session, rows, "doc_id long, text string, source string")

    weights = {"a": 1.0, "b": 2.0, "c": math.nan, "absent": 5.0}
    flat_mix = SourceMix(
        create_small_df(spark, weights.items(), "source string, weight double"),
        budget=0.9,
        length_power=0,
    )
    return collect_concurrently(
        plan=lambda: SOURCE_MIX.plan(create_docs_df(spark, ROWS)),
        mixed=lambda: SOURCE_MIX.apply(
            create_docs_df(without_broadcasts(spark), ROWS[::-1]).repartition(3)
        ),
        flat=lambda: flat_mix.apply(
            create_docs_df(spark, [*DUPLICATE_ROWS, (1000, "", "c"), (1001, None, "d")])
        ),
        wordless=lambda: SOURCE_MIX.plan(create_docs_df(spark, [(1, None, None)])),
        empty=lambda: SOURCE_MIX.plan(create_docs_df(spark, [])),
        sample=lambda: source_mix_plan(spark, medium_dir),
    )


@pytest.mark.parametrize("name", ["plan", "sample"])
def test_sources_reach_their_capped_targets(result, medium_dir, name):
    sample_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(medium_dir, "documents")
    ]
    rows_by_source = group_by_source(
        result(name), ROWS if name == "plan" else sample_rows
    )
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        assert sum(row["taken"] for row in rows_by_source[source]) == pytest.approx(
            target, rel=0.01
        )
        for row in rows_by_source[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
            )
    assert sum(abs(row.copies - row.rate) >= 1 for row in result(name)) < 0.05 * len(
        result(name)
    )


def test_rates_are_exponential_in_size_and_meet_targets(result):
    for rows in group_by_source(result("plan"), ROWS).values():
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=1e-4
        )
        coefficients = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if row["size"] and 1e-300 < row["rate"] < 2.999
        ]
        assert coefficients == pytest.approx(coefficients[:1] * len(coefficients))


def test_mix_matches_plan_regardless_of_partitioning(result):
    expected = [
        (*ROWS[row.doc_id], *CONFLICTING_COLUMN_NAMES)
        for row in result("plan")
        for _ in range(row.copies)
    ]
    assert sorted_row_reprs(result("mixed")) == sorted_row_reprs(expected)


def test_duplicate_rows_are_sampled_equally_and_unweighted_sources_are_dropped(result):
    assert Counter(row.source for row in result("flat")) == pytest.approx(
        {"a": 180, "b": 360}, abs=2
    )
    assert all(
        count % 2 == 0 for count in Counter(row.text for row in result("flat")).values()
    )


def test_plan_handles_empty_input_and_null_text(result):
    assert result("empty") == [] and result("wordless") == [(1, 0, 0, 0.0, 0, 1.0, 1)]
