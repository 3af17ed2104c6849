"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and keywords
that precede an identifier. A parser for each PII kind then expands the anchor into a span and validates it.
Most text contains no anchors, so it is scanned once and never parsed.

Spans of the same kind are leftmost, non-overlapping matches, and substrings of an invalid span are not
retried. Spans of different kinds may overlap. Offsets are in code points, with an exclusive end.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from monthwise.llm.batches import to_python_list, slice_text_batches
from monthwise.llm.frames import sanitize_text, configure_arrow_batch_size

# PII kinds detectable by format alone; the others need context such as a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_STREET_SUFFIXES = (
    "street",
    "avenue",
    "ave",
    "road",
    "boulevard",
    "blvd",
    "lane",
    "drive",
)
_MAX_STREET_NAME_CHARS = 80


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(documents).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's position in its text. ``floor`` is the end offset of the previous span of the same kind."""

    text: str
    start: int
    end: int
    floor: int


_Parser = Callable[[_Anchor], tuple[int, int] | None]


class _PiiKind(NamedTuple):
    name: str
    anchors: Sequence[str]
    expand: _Parser
    is_valid: Callable[[str], bool] = bool


def _make_anchor_parser(pattern: str) -> _Parser:
    """Build a parser that matches ``pattern`` at the start of the anchor."""
    matcher = re.compile(pattern).match
    return lambda anchor: (match := matcher(anchor.text, anchor.start)) and match.span()


def _make_keyword_parser(pattern: str) -> _Parser:
    """Build a parser that matches ``pattern`` after a whole-word anchor, skipping fillers like 'number is' or 'no.:'."""
    matcher = re.compile(
        rf"(?i:(?: ?(?:number|no\.?|nr\.?|is))*)[ :#=]{{1,4}}({pattern})(?![A-Za-z0-9])"
    ).match

    def expand(anchor: _Anchor) -> tuple[int, int] | None:
        if anchor.text[anchor.start - 1 : anchor.start].isalnum():
            return None
        return (match := matcher(anchor.text, anchor.end)) and match.span(1)

    return expand


def _make_email_parser(domain_pattern: str) -> _Parser:
    """Build a parser that matches a domain after the anchor and the longest local part before it."""
    matcher = re.compile(domain_pattern).match

    def expand(anchor: _Anchor) -> tuple[int, int] | None:
        start = anchor.start
        match = matcher(anchor.text, anchor.end)
        while (
            match
            and start > anchor.floor
            and anchor.text[start - 1] in _EMAIL_LOCAL_PART_CHARS
        ):
            start -= 1
        return (start, match.end()) if start < anchor.start else None

    return expand


def _parse_url_credentials(anchor: _Anchor) -> tuple[int, int] | None:
    return (
        match := re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)").match(anchor.text, anchor.end)
    ) and match.span()


def _parse_street_address(anchor: _Anchor) -> tuple[int, int] | None:
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    match = _ADDRESS_PREFIX_PATTERN.search(
        anchor.text,
        max(anchor.floor, anchor.start - _MAX_STREET_NAME_CHARS),
        anchor.start,
    )
    return match and (match.start(), anchor.end)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    """Check the minimum IBAN length and the ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


_PII_KINDS = (
    _PiiKind(
        "email", ["@"], _make_email_parser(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
    ),
    _PiiKind(
        "ip",
        string.digits,
        _make_anchor_parser(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
        _is_ip,
    ),
    _PiiKind(
        "card", string.digits, _make_anchor_parser(r"[0-9](?:[ -]?[0-9])*+"), _is_card
    ),
    _PiiKind(
        "phone",
        ["+"],
        _make_anchor_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
    _PiiKind(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        _make_email_parser(
            r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
        ),
    ),
    _PiiKind(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(r"\(?[0-9][ ()./0-9-]{5,20}[0-9]"),
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
    ),
    _PiiKind("login", ["://"], _parse_url_credentials),
    _PiiKind(
        "iban",
        ["iban"],
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    _PiiKind(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    _PiiKind(
        "account",
        ["account", "acct", "passport"],
        _make_keyword_parser(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}"),
    ),
    _PiiKind(
        "address", [f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address
    ),
)


class _PiiScanner:
    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for anchor in {anchor for kind in _PII_KINDS for anchor in kind.anchors}:
            kind_indices = [
                kind_index
                for kind_index, kind in enumerate(_PII_KINDS)
                if anchor in list(kind.anchors)
            ]
            self._automaton.add_word(anchor, (len(anchor), kind_indices))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        """Yield each text with its PII spans, sorted by start offset and then by ``_PII_KINDS`` order."""
        for text, lowered in zip(
            to_python_list(texts), to_python_list(pc.ascii_lower(texts))
        ):
            prev_ends, matches = [0] * len(_PII_KINDS), []
            for last_index, (length, kind_indices) in self._automaton.iter(lowered):
                for kind_index in kind_indices:
                    kind, start = _PII_KINDS[kind_index], last_index + 1 - length
                    if start >= prev_ends[kind_index] and (
                        span := kind.expand(
                            _Anchor(text, start, last_index + 1, prev_ends[kind_index])
                        )
                    ):
                        prev_ends[kind_index] = span[1]
                        if kind.is_valid(text[span[0] : span[1]]):
                            matches.append((span[0], kind_index, span[1]))
            yield text, [
                Span(_PII_KINDS[kind_index].name, start, end)
                for start, kind_index, end in sorted(matches)
            ]


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each input row's id and PII ``spans`` (``kind``, ``start``, ``end``), sorted by start offset.

    Null or empty text has no spans. Ids may be null or duplicated, and other columns are ignored.
    Long texts are scanned in full, and empty input produces an empty result.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def detect_pii_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _PiiScanner()
        for batch in slice_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(
                [spans for _, spans in scanner.scan(batch["text"])], spans_type
            )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(id_col, detect_pii_spans(sanitize_text(text_col)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""

    @arrow_udf("string")
    def mask_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _PiiScanner()
        for batch in slice_text_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(
                [
                    _mask_spans(text, spans)
                    for text, spans in scanner.scan(batch["text"])
                ],
                pa.string(),
            )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        text_col, when(col(text_col).isNotNull(), mask_text(sanitize_text(text_col)))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in Span._fields))
        ),
        ",",
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
