"""Parsing of uploaded CSV files stored in a binary column, each with its own header.

Spark's CSV reader assumes one column order for all files and reads files rather than column values.
Records are therefore extracted with regular expressions, which keeps the job in the JVM and avoids shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    transform,
    upper,
    when,
)

from monthwise.functions.text import month_from_parts, null_if_empty, parse_month
from monthwise.operators.cleaning import coerce_numeric
from monthwise.schemas import SOURCE_SCHEMA
from monthwise.sources.csv_files import EXPORT_ENCODING

# RFC 4180. A quote opens a quoted section only at the start of a field. The quantifiers are
# possessive, so matching never backtracks and long fields cannot overflow the stack.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"


def parse_uploads(files: DataFrame, encoding: str = EXPORT_ENCODING) -> DataFrame:
    """Parse uploads into the typed source columns, with one row per record and one per rejected file.

    Rejected rows have a ``reason``; a rejected record also keeps its raw text in ``record``.
    """
    is_accepted = col("reason").isNull()
    data_lines = when(is_accepted, F.slice("lines", 2, size("lines")))
    records = (
        _read_headers(files, encoding)
        .select("*", posexplode_outer(data_lines).alias("index", "record"))
        .filter(~is_accepted | col("record").isNotNull())
        .withColumn("fields", _split_fields(col("record")))
        .withColumn(
            "reason",
            coalesce(
                "reason", when(size("fields") != col("width"), "wrong field count")
            ),
        )
    )
    parsed_df = records.select(
        "file_id",
        "file_name",
        (col("index").cast("long") + 1).alias("record_no"),
        "reason",
        when(~is_accepted, col("record")).alias("record"),
        "has_month",
        *[
            null_if_empty(_unquote(get("fields", col("places")[i]))).alias(name)
            for i, name in enumerate(SOURCE_SCHEMA.names)
        ],
    )
    derived_month = month_from_parts("period_year", "period_month")
    month = when(col("has_month"), parse_month("yyyy_mm")).otherwise(derived_month)
    return coerce_numeric(parsed_df.withColumn("yyyy_mm", month).drop("has_month"))


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).select(
        "file_id", "record_no", *SOURCE_SCHEMA.names
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows to quarantine; ``record_no`` is null if the whole file was rejected."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "record_no", "reason", "record"
    )


def _read_headers(files: DataFrame, encoding: str) -> DataFrame:
    """Return each file's non-empty lines, the header index of each source column, and any rejection reason."""
    lines = regexp_extract_all(decode("csv_bytes", encoding), lit(_RECORD_PATTERN))
    header = col("header")
    has_month = array_contains(header, "YYYY_MM")
    has_period_cols = array_contains(header, "PERIOD_YEAR") & array_contains(
        header, "PERIOD_MONTH"
    )
    col_indices = transform(
        lit(SOURCE_SCHEMA.names),
        lambda name: array_position(header, upper(name)).cast("int") - 1,
    )
    return (
        files.select("file_id", "file_name", array_remove(lines, "").alias("lines"))
        .withColumn("header", transform(_split_fields(get("lines", 0)), _unquote))
        .select(
            "file_id",
            "file_name",
            "lines",
            size(header).alias("width"),
            has_month.alias("has_month"),
            col_indices.alias("places"),
            when(header.isNull(), "empty file")
            .when(~(has_month | has_period_cols), "no month columns")
            .alias("reason"),
        )
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
