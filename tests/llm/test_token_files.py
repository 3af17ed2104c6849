"""Test token files against direct tokenization of each full text."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from monthwise.llm.token_files import (
    TOKENIZER_FILE,
    Encoder,
    read_tokens,
    token_file_index,
    write_tokens,
)
from tests.llm.support import documents, sorted_row_reprs, prose
from tests.support import read_rows

TEXT_FRAGMENTS = [
    *"abJEIsΣß İé\u030c\u0338'.,!<|>=_-1²\t\n\x0b\x1c\x85\u00a0\u2003北😀\x00",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
ROWS = [
    *((i * 37 % 101, " ".join(prose(i, i))) for i in range(60)),
    (-4, " ".join(prose(1, 300)) * 700),
    (200, None),
    (201, ""),
    (202, "twice"),
    (202, "twice"),
    (202, "tied"),
    (None, "nameless"),
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return Encoder(tokenizer_file(), by_word=True, cached_words=50)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_file("byte_bpe_50k.json"), by_word=True)


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (2**32 - 1, "<u4")])
def test_shards_form_contiguous_sequence_and_round_trip(
    spark, tmp_path, encode, by_word, end_id, dtype
):
    path = tmp_path / "with space é"
    write_tokens(documents(spark, ROWS), str(path), by_word, end_id)
    # Simulate an orphaned file from a failed task attempt.
    (path / "v000001" / "part-000000-lost.bin").write_bytes(b"\xff" * 6)
    rows = read_tokens(spark, str(path)).orderBy("position").collect()
    assert sorted_row_reprs((row.doc_id, row.ids) for row in rows) == sorted_row_reprs(
        (doc_id, [*encode(text), end_id]) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [None, *sorted(row[0] for row in ROWS[:-1])]
    assert [row.position for row in rows] == list(range(len(ROWS)))
    expected_starts = list(
        itertools.accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    assert [row.start for row in rows] == expected_starts

    shards = (
        pq.read_table(path / "v000001" / "manifest").sort_by("token_base").to_pylist()
    )
    stems = [path / "v000001" / shard["name"] for shard in shards]
    all_tokens = np.concatenate(
        [np.memmap(f"{stem}.bin", dtype, "r") for stem in stems]
    )
    offsets = [
        np.memmap(f"{stem}.idx", "<u8", "r")[:-1] + shard["token_base"]
        for stem, shard in zip(stems, shards)
    ]
    assert len(shards) > 1 and all_tokens.tolist() == [
        token for row in rows for token in row.ids
    ]
    assert np.concatenate(offsets).tolist() == expected_starts


def test_write_replaces_previous_version(spark, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    write_tokens(
        documents(spark, [(1, "Two  spaces")]),
        str(tmp_path),
        Encoder(tokenizer_path),
        50_256,
    )
    assert (
        Tokenizer.from_file(tokenizer_path).decode(
            read_tokens(spark, str(tmp_path)).first().ids
        )
        == "Two  spaces"
    )
    write_tokens(documents(spark, []), str(tmp_path), Encoder(tokenizer_path), 50_256)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_job_returns_offsets_and_checksums(spark, small_dir, encode):
    start, expected = 0, []
    for row in sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_index(spark, small_dir).collect()) == expected
