"""Test tokenizer alignment against a reference that encodes full texts and intersects token end offsets."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from monthwise.llm.token_alignment import (
    TokenAligner,
    TokenBatch,
    align_tokens,
    tokenizer_alignment_summary,
)
from tests.llm.support import documents, sorted_row_reprs, prose, collect_concurrently
from tests.support import read_rows

TEXT_FRAGMENTS = [
    *"  \n\t\r\0\x1f\x85\xa0᠎ 　�éß漢😀'.",
    "  ",
    "'s",
    "word",
    "The",
    "1234",
    "<s>",
    "<0x41>",
]
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "  ",
            "a ",
            " a",
            "a  b  ",
            "<|endoftext|> <unk> </s>",
            "marked▁space",
            "▁",
        ]
    ),
    *[
        (None, "no id"),
        (20, "twice over"),
        (20, "twice over"),
        (21, "=" * 5001),
        (22, " ".join(prose(0, 100_000))),
    ],
    *(
        (100 + n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 40)))
        for n in range(1500)
    ),
]


def tokenizer_paths():
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def reference_groups(rows):
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths()[1])
    tokenizer_a.encode_special_tokens = True
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for _, text in rows:
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        token_bytes = [
            bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
            for token_id in a_ids
        ], list(map(piece_to_bytes, b_ids))
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            yield []
            continue
        a_index, b_index = (
            {
                end: n
                for n, end in enumerate(
                    itertools.accumulate(map(len, tokens), initial=0)
                )
            }
            for tokens in token_bytes
        )
        spans = itertools.pairwise(sorted(a_index.keys() & b_index.keys()))
        yield [
            (
                a_ids[a_index[start] : a_index[end]],
                b_ids[b_index[start] : b_index[end]],
                end,
            )
            for start, end in spans
        ]


def link_counts(alignments):
    return Counter(
        (a_ids[-1], b_ids[-1]) for groups in alignments for a_ids, b_ids, _ in groups
    )


def reference_summary(rows, alignments):
    counts = link_counts(alignments)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), groups in zip(rows, alignments):
        links = [(a_ids[-1], b_ids[-1]) for a_ids, b_ids, _ in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


@pytest.fixture(scope="module")
def expected():
    return list(reference_groups(ROWS))


@pytest.fixture(scope="module")
def result(spark, small_dir):
    aligner = TokenAligner(*tokenizer_paths())
    docs_df = documents(spark, ROWS).repartition(2)
    return collect_concurrently(
        groups=lambda: aligner.align(docs_df),
        links=lambda: aligner.link_counts(docs_df),
        summary=lambda: aligner.summary(docs_df),
        tokenless=lambda: aligner.summary(documents(spark, [(1, None), (2, "▁")])),
        empty=lambda: aligner.summary(documents(spark, [])),
        job=lambda: tokenizer_alignment_summary(spark, small_dir),
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59))), max_size=4
    )
)
def test_alignment_finds_every_shared_token_boundary(doc_boundaries):
    def make_batch(side):
        ends = [
            sorted(60 * n + end for end in {*boundaries[side], 60})
            for n, boundaries in enumerate(doc_boundaries)
        ]
        flat_ends = np.array([*itertools.chain(*ends)], np.int64)
        return TokenBatch(flat_ends, flat_ends, np.cumsum([0, *map(len, ends)]))

    aligned = align_tokens(make_batch(0), make_batch(1))
    shared_ends = sorted({*aligned.a.ends} & {*aligned.b.ends})
    assert (
        list(aligned.a.ends[aligned.last_a])
        == list(aligned.b.ends[aligned.last_b])
        == shared_ends
    )


def test_long_span_without_shared_boundary_forms_one_group():
    odd_ends = np.array([*range(1, 400_000, 2), 400_000])
    even_ends = np.arange(2, 400_001, 2)
    aligned = align_tokens(
        *(
            TokenBatch(ends, ends, np.array([0, len(ends)]))
            for ends in (odd_ends, even_ends)
        )
    )
    assert (aligned.last_a.tolist(), aligned.last_b.tolist()) == (
        [len(odd_ends) - 1],
        [len(even_ends) - 1],
    )


def test_groups_match_full_text_reference(result, expected):
    actual = [(row.doc_id, list(map(tuple, row.groups))) for row in result("groups")]
    assert sorted_row_reprs(actual) == sorted_row_reprs(
        (doc_id, groups) for (doc_id, _), groups in zip(ROWS, expected)
    )


def test_link_counts_are_aggregated_across_corpus(result, expected):
    assert {
        (a_id, b_id): count for a_id, b_id, count in result("links")
    } == link_counts(expected)
    assert sorted_row_reprs(result("summary")) == sorted_row_reprs(
        reference_summary(ROWS, expected)
    )


def test_summary_handles_input_without_tokens(result):
    assert sorted(result("tokenless")) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]
    assert result("empty") == []


def test_job_summarizes_every_document(result, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert sorted(result("job")) == sorted(
        reference_summary(rows, list(reference_groups(rows)))
    )
