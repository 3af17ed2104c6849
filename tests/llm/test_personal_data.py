"""Test anchor-based PII detection against full-text regex matching. All personal data here is synthetic."""

import hashlib
import random
import re

import pytest

from monthwise.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents
from tests.support import read_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@@..++- ()019aZ_é😀\n٣\x00",
    "255",
    "256.",
    "1.2.",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 555",
    "0000000",
]


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def test_base_spans_equal_leftmost_regex_matches(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(4000)
    ]
    texts += [
        None,
        "",
        "7" * 5000,
        "0" * 5000 + ".1.1.1",
        "@" * 50_000,
        "é word " * 300_000 + "a@b.c",
    ]
    rows = find_personal_data(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    expected = list(map(base_spans, texts))
    assert [
        [span for span in row.spans if span.kind in BASE_KINDS] for row in rows
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(BASE_KINDS)


def test_masks_contextual_matches_and_ignores_near_misses(spark):
    cases = {
        "Write to jo.doe [at] example [dot] org.": "Write to [SPELLED_EMAIL].",
        "mailto:jo@example.org or tel:030/1234567": "mailto:[EMAIL] or tel:[LOCAL_PHONE]",
        "ftp://jo:pa!!@localhost/a": "ftp://[LOGIN]@localhost/a",
        "IBAN: DE89 3704 0044 0532 0130 00, thanks": "IBAN: [IBAN], thanks",
        "Social Security number is 123-45-6789": "Social Security number is [SSN]",
        "Account no. 12345678; passport #X1234567": "Account no. [ACCOUNT]; passport #[ACCOUNT]",
        "At 12b Old Mill Road, 😀 +1 (555) 555-0100": "At [ADDRESS], 😀 [PHONE]",
        "me@10.0.0.1 paid": "[EMAIL] paid",
    }
    negatives = [
        None,
        "",
        "IBAN DE88 3704 0044 0532 0130 00",
        "SSN 000-12-3456",
        "hotel 1234567",
        "http://host:80/a@",
    ]
    negatives += [
        "a 3 mile road",
        "5 Main Streets",
        "account for 12",
        "version 1.2.3.400",
        "4111 1111 1111 1112",
    ]
    cases |= {text: text for text in negatives}
    rows = mask_personal_data(documents(spark, [(1, text) for text in cases])).collect()
    assert rows == [(1, masked, *CONFLICTING_COLUMN_NAMES) for masked in cases.values()]


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text deliberately starts with an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, concat(string(X'FF'), ' a@b.c') AS text")
    assert find_personal_data(docs_df).first().spans == [("email", 2, 7)]


def test_job_counts_and_hashes_base_spans(spark, medium_dir):
    expected = []
    for row in read_rows(medium_dir, "documents"):
        spans = base_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(personal_data_spans(spark, medium_dir).collect()) == sorted(expected)
