"""Strict parsing of exported text fields. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, length, lit, nullif, trunc, when

from monthwise.functions.numeric import ColumnOrName, to_column, finite_or_null

# Validate before casting, since Spark's casts also accept inputs such as '1d', '0x1p3' or a bare year.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-([0-9]{1,2}|[0-9]{2}-[0-9]{2})\z"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    text = to_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_month(text: ColumnOrName) -> Column:
    """Parse a valid YYYY-MM, YYYY-M or YYYY-MM-DD string and truncate it to the first day of the month."""
    text = to_column(text)
    return when(text.rlike(_MONTH_PATTERN), trunc(text.try_cast("date"), "month"))


def month_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month for a four-digit year and a month from 1 to 12."""
    year = to_column(year).cast("string")
    month = to_column(month).cast("string")
    return when(length(month) <= 2, parse_month(concat(year, lit("-"), month)))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(to_column(text), lit(""))
