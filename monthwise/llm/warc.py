"""Write pages as WARC 1.1 archives and read archives of any size in byte-range splits.

Each record is a separate gzip member, so a task can start mid-file: it scans for the gzip magic
number, validates the record boundary, and reads every record that starts within its split.
"""

import base64
import datetime
import hashlib
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.llm import files
from monthwise.llm.batches import slice_text_batches
from monthwise.llm.frames import (
    MaterializedTable,
    sanitize_text,
    configure_arrow_batch_size,
)
from monthwise.session import new_run_path, get_task_count
from monthwise.sources import storage

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, page_id long,"
    " refers_to_record string, refers_to long, status int, content_type string, payload binary,"
    " payload_bytes long, payload_digest string"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_BLOCK_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20


def warc_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, storing duplicate payloads as revisits, and read the records back."""
    output = output or new_run_path(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_warc(pages, output)
    return read_warc(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> str:
    """Write one record per row to a new version of ``path``, one archive per task, and return its directory URI.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a
    response and the others become revisits of it. Rows tied for that id are all responses, as are duplicates
    whose ids are all null. Null HTML becomes an empty payload, a null URL becomes about:blank, and URL
    characters invalid in a header are percent-encoded. Long pages are never split or truncated.
    Empty input produces no archive. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    version_path = storage.next_version_path(pages.sparkSession, path)
    version_uri = storage.to_qualified_uri(pages.sparkSession, version_path)
    configure_arrow_batch_size(pages.sparkSession)
    hashed_pages = pages.select(
        col(id_col).cast("long").alias("id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("text"),
    ).withColumn("key", unhex(sha2("text", 256)))
    duplicates = MaterializedTable(
        hashed_pages.where(F.length("text") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in slice_text_batches(batches)
            for page in zip(*batch.to_pydict().values())
        )
        if (first_page := next(page_iter, None)) is not None:
            name = f"{files.make_part_name()}.warc.gz"
            with files.open_output_stream(f"{version_uri}/{name}") as archive:
                for page in itertools.chain([first_page], page_iter):
                    archive.write(
                        zlib.compress(_format_record(*page, date), level, _GZIP_FORMAT)
                    )
                length = archive.tell()
            yield pa.record_batch({"name": [name], "length": [length]})

    records = hashed_pages.join(duplicates.join_side, "key", "left").select(
        "id", "url", "text", "original"
    )
    records.mapInArrow(write_partition, "name string, length long").write.parquet(
        f"{version_path}/manifest"
    )
    return version_uri


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read ``write_warc`` output, or any ``*.warc.gz`` files under ``path``, as one ``RECORD_SCHEMA`` row per record.

    A revisit has a null ``payload`` but reports the original payload's size and digest. Digests are base32
    SHA-1, recomputed whenever the payload is present. Corrupt data produces a row of type 'damaged',
    and reading resumes after it. The result does not depend on ``split_bytes``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with files.open_mapped(split["file"]) as file:
                for offset, content in _ArchiveReader(file).records(
                    split["start"], split["start"] + split_bytes
                ):
                    records.append(
                        {
                            "file": split["file"],
                            "offset": offset,
                            **_parse_record(content),
                        }
                    )
                    if (buffered_bytes := buffered_bytes + len(content)) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = _list_archives(spark, path).where(col("length") > 0).select("file", start)
    return splits.repartition(get_task_count(spark), "file", "start").mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    if storage.list_dir_numbers(spark, path, "v"):
        version_path = storage.require_version_path(spark, path, files.COMMIT_MARKER)
        version_uri = storage.to_qualified_uri(spark, version_path)
        manifest = spark.read.parquet(f"{version_path}/manifest")
        return manifest.select(
            concat(lit(f"{version_uri}/"), "name").alias("file"), "length"
        )
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing.select(col("_metadata.file_path").alias("file"), "length")


class _ArchiveReader:
    """Reader for the gzip members of a file, buffering one block at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._block = b""
        self._block_start = 0

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """Yield (offset, content) for each record that starts in the range, with empty content for corrupt data.

        Also yield records just past the range that the next reader cannot validate because corrupt data follows.
        """
        offset = self._next_boundary(start, end) if start else 0
        while (
            offset is not None
            and offset < self._size
            and not (offset >= end and self._is_boundary(offset))
        ):
            content, next_offset = self._member(offset) or (
                b"",
                self._next_boundary(offset + 1, end),
            )
            yield offset, content
            offset = next_offset

    def _next_boundary(self, start: int, end: int) -> int | None:
        while start < min(end, self._size):
            magic_pos = self._read(start).find(_GZIP_MAGIC)
            if (
                magic_pos >= 0
                and start + magic_pos < end
                and self._is_boundary(start + magic_pos)
            ):
                return start + magic_pos
            start += magic_pos + 1 if magic_pos >= 0 else _FEED_BYTES - len(_GZIP_MAGIC)
        return None

    def _is_boundary(self, offset: int) -> bool:
        """Check whether a record starts at ``offset``, rejecting false positives from archives nested in a payload.

        A nested record lies within one stored deflate block, so a run of them cannot exceed the maximum block size.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (member := self._member(offset)):
            offset = member[1]
        return offset >= lookahead_end

    def _member(self, offset: int) -> tuple[bytes, int] | None:
        """Return the gzip member's content and end offset, or None if it lacks a WARC header or valid checksum."""
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        while (
            not inflater.eof
            and _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)])
            and (data := self._read(offset))
        ):
            try:
                content += inflater.decompress(data)
            except zlib.error:
                return None
            offset += len(data) - len(inflater.unused_data)
        return (
            (bytes(content), offset)
            if inflater.eof and content.startswith(_WARC_MAGIC)
            else None
        )

    def _read(self, offset: int) -> bytes:
        if offset < self._block_start or min(
            offset + _FEED_BYTES, self._size
        ) > self._block_start + len(self._block):
            self._block, self._block_start = (
                self._file.read_at(min(_BLOCK_BYTES, self._size - offset), offset),
                offset,
            )
        return self._block[
            offset - self._block_start : offset - self._block_start + _FEED_BYTES
        ]


def _format_record(
    page_id: int | None, url: str, payload: bytes, original_id: int | None, date: str
) -> bytes:
    digest = _payload_digest(payload)
    is_revisit = original_id is not None and original_id != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        refers_to = _record_id(original_id, digest, date)
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": refers_to,
            "Refers-To-Page-ID": original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(content: bytes) -> dict:
    _, fields, body = _parse_headers(content)
    length = _parse_int64(fields.get("content-length"))
    if length is None or not 0 <= length <= len(body) or body[length:].strip(b"\r\n"):
        return {"record_type": "damaged"}
    payload = body[:length]
    status = None
    payload_headers = fields
    if fields.get("content-type", "").startswith("application/http"):
        status_line, payload_headers, payload = _parse_headers(payload)
        status = _parse_int64(status_line.partition(" ")[2][:3])
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "status": status,
        "content_type": payload_headers.get("content-type"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int64(payload_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            fields.get("warc-payload-digest", "").rpartition(":")[2]
            if is_revisit
            else _payload_digest(payload)
        ),
    }


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the first line, the header fields keyed by lowercase name, and the body."""
    header, _, body = content.partition(_BLANK_LINE)
    first_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_int64(text: str | None) -> int | None:
    is_integer = text and len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"
