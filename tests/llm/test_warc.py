"""Test that WARC archives round-trip exactly, regardless of input split boundaries."""

import base64
import gzip
import hashlib
import random

import pytest

from monthwise.llm.warc import read_warc, warc_records, write_warc
from tests.llm.support import (
    assert_matches_sql_spec,
    sorted_row_reprs,
    prose,
    min_non_null,
    table,
    without_broadcasts,
)

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (i, f"http://example.org/{i}", " ".join(prose(i % 40, 300)))
        for i in range(60, 0, -1)
    ),
    *((100 + i, "http://example.org/", "<p>é</p>") for i in range(30)),
    (200, "http://example.org/long", " ".join(prose(0, 250_000))),
    (201, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (202, None, None),
    (203, "http://example.org/é\r\nWARC-Type: x", ""),
    *[(204, "http://example.org/", "twice")] * 2,
    (None, "http://example.org/", "twice"),
    (None, "http://example.org/", "nameless"),
]
URLS = {
    None: "about:blank",
    "http://example.org/é\r\nWARC-Type: x": "http://example.org/%C3%A9%0D%0AWARC-Type:%20x",
}


def member(payload, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_payloads(spark, warc_dir, split_bytes):
    return [
        row.payload
        for row in read_warc(spark, str(warc_dir), split_bytes)
        .orderBy("offset")
        .collect()
    ]


@pytest.mark.parametrize(
    ("min_revisit_bytes", "split_bytes"), [(0, 1 << 30), (9, 3000)]
)
def test_round_trip_preserves_pages(spark, tmp_path, min_revisit_bytes, split_bytes):
    session = without_broadcasts(spark) if min_revisit_bytes else spark
    write_warc(table(session, PAGES, SCHEMA), str(tmp_path), min_revisit_bytes)
    records = read_warc(spark, str(tmp_path), split_bytes).collect()
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min_non_null(
            page[0] for page in PAGES if (page[2] or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, URLS.get(url, url), *record_fields, len(payload), digest)
        )
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert sorted_row_reprs(
        [record[name] for name in columns] for record in records
    ) == sorted_row_reprs(expected)
    responses = {
        record.record_id: record.page_id
        for record in records
        if record.record_type == "response"
    }
    assert all(
        responses[record.refers_to_record] == record.refers_to
        for record in records
        if record.refers_to
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


@pytest.mark.parametrize("split_bytes", [997, 40_000])
def test_nested_archive_is_not_parsed_as_records(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    nested = b"".join(member(rng.randbytes(500)) for _ in range(250))
    payloads = [
        b"first",
        nested,
        b"\x1f\x8b\x08" * 900,
        *(rng.randbytes(700) for _ in range(120)),
        nested[:5000],
    ]
    (tmp_path / "100% café.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    assert read_payloads(spark, tmp_path, split_bytes) == payloads


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "small.warc.gz").write_bytes(member(b"a") + member(b"") + member(b"c"))
    (tmp_path / "empty.warc.gz").touch()
    assert read_payloads(spark, tmp_path, 1) == [b"a", b"", b"c"]


@pytest.mark.parametrize("split_bytes", [5000, 1 << 30])
def test_reports_corrupt_records_and_resumes_reading(spark, tmp_path, split_bytes):
    payloads = [random.Random(seed).randbytes(1000) for seed in range(200)]
    members = list(map(member, payloads))
    # Deliberately corrupt one record and truncate the last one.
    members[90], members[-1] = (
        members[90][:300] + bytes(20) + members[90][320:],
        members[-1][:-9],
    )
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    assert read_payloads(spark, tmp_path, split_bytes) == [
        *payloads[:90],
        None,
        *payloads[91:-1],
        None,
    ]


def test_empty_table_produces_no_records(spark, tmp_path):
    write_warc(table(spark, [], SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_job_matches_sql_spec(spark, medium_dir):
    assert_matches_sql_spec(
        warc_records(spark, medium_dir).collect(), medium_dir, "warc_records"
    )
