"""Test uploads, CSV parsing, versioned storage and the model registry. All malformed files are synthetic."""

import csv
import datetime
import io
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from monthwise.plans import evaluation, scoring
from monthwise.schemas import MEASURE_COLS
from monthwise.sources import metric_documents, registry, storage, uploads
from tests.support import (
    RECEIVED_AT,
    assert_same_rows,
    make_input_df,
    read_rows,
    collect_rows,
)


def make_upload(file_id: int, text: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": "kpi.csv",
        "received_at": RECEIVED_AT,
        "csv_bytes": text.encode("latin-1"),
    }


def ingest_with_csv_module(files: list[dict]) -> list[dict]:
    def parse_number(text):
        is_decimal = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
        ) and math.isfinite(float(text))
        return float(text) if is_decimal else None

    def parse_month(text):
        parts = re.fullmatch(r"(\d{4})-(\d\d?)|(\d{4})-(\d\d)-(\d\d)", text)
        try:
            return parts and datetime.date(
                *[*map(int, filter(None, parts.groups())), 1][:3]
            ).replace(day=1)
        except ValueError:
            return None

    expected = []
    for file in files:
        header, *records = [
            *filter(
                None,
                csv.reader(
                    io.StringIO(file["csv_bytes"].decode("latin-1"), newline="")
                ),
            )
        ] or [[]]
        for record_no, record in enumerate(records, 1):
            fields = dict(zip(header, record))
            if len(record) == len(header) and (
                "YYYY_MM" in fields or {"PERIOD_YEAR", "PERIOD_MONTH"} <= set(fields)
            ):
                period = (
                    fields["YYYY_MM"]
                    if "YYYY_MM" in fields
                    else f"{fields['PERIOD_YEAR']}-{fields['PERIOD_MONTH']}"
                )
                row = {"file_id": file["file_id"], "record_no": record_no}
                row |= {
                    name: fields.get(name.upper()) or None
                    for name in ("agency_name", "indicator_name")
                }
                expected.append(
                    {
                        **row,
                        "yyyy_mm": parse_month(period),
                        **{
                            m: parse_number(fields.get(m.upper(), ""))
                            for m in MEASURE_COLS
                        },
                    }
                )
    return expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    names=st.lists(
        st.text(' ,"\r\n\\aé\x85', min_size=1, max_size=8), min_size=30, max_size=60
    )
)
def test_upload_preserves_special_characters_in_names(spark, names):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("YYYY_MM", "AGENCY_NAME"), *(("2015-01", name) for name in names)]
    )
    parsed_df = uploads.get_accepted_records(
        uploads.parse_uploads(
            make_input_df(spark, "kpi_files", [make_upload(1, buffer.getvalue())])
        )
    )
    assert [
        row.agency_name for row in parsed_df.orderBy("record_no").collect()
    ] == names


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path / "layer")
    spark.range(3).write.parquet(storage.next_version_path(spark, path))
    (tmp_path / "layer" / "v000002").mkdir()
    assert spark.read.parquet(storage.require_version_path(spark, path)).count() == 3
    spark.range(5).write.parquet(storage.next_version_path(spark, path))
    assert storage.require_version_path(spark, path).endswith("v000003")
    assert spark.read.parquet(storage.require_version_path(spark, path)).count() == 5


def test_resolves_versions_when_success_markers_are_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    session.range(3).write.parquet(storage.next_version_path(session, str(tmp_path)))
    assert storage.require_version_path(session, str(tmp_path)).endswith("v000001")


def test_publishing_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    spark.range(3).write.parquet(storage.next_version_path(spark, str(tmp_path)))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_upsert_replaces_entry_with_same_model_id(spark, awkward_dir, tmp_path):
    entries = read_rows(awkward_dir, "model_registry")
    registry.upsert_entries(
        make_input_df(spark, "model_registry", entries), str(tmp_path / "registry")
    )
    entries[0] |= {"feature_cols": ["z", "a", "m"], "coefficients": [3.0, 1.0, 2.0]}
    registry_df = registry.upsert_entries(
        make_input_df(spark, "model_registry", entries[:1]), str(tmp_path / "registry")
    )
    assert_same_rows(collect_rows(registry_df), entries)


def test_side_outputs_report_skipped_records_and_best_trials(
    spark, awkward_dir, tmp_path
):
    for job in (
        evaluation.tuning_impact_from_json,
        scoring.evaluate_saved_models,
        evaluation.parameter_sensitivity,
    ):
        job(spark, awkward_dir, str(tmp_path))
    reason_counts_df = (
        spark.read.parquet(
            storage.require_version_path(spark, f"{tmp_path}/unreadable")
        )
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "missing": 1,
        "empty": 1,
        "malformed": 5,
    }
    skipped_models_df = spark.read.parquet(
        storage.require_version_path(spark, f"{tmp_path}/passed_over")
    )
    assert skipped_models_df.collect() == [(4, "legacy", ["Year", "b"])]
    assert (
        spark.read.parquet(
            storage.require_version_path(spark, f"{tmp_path}/best_trials")
        ).count()
        == 4 * 5
    )


def test_non_numeric_json_metrics_parse_as_null(spark):
    text = '{"Tuned": {"m": {"a": 1.25, "b": "2", "c": true, "d": [1], "e": 12345678901234567890}, "n": 3}}'
    parsed_df = metric_documents.parse_documents(
        make_input_df(spark, "metric_documents", [{"run_id": 1, "metrics_json": text}])
    )
    values = dict(
        metric_documents.flatten_metrics(parsed_df).select("metric", "value").collect()
    )
    assert values == {
        "a": 1.25,
        "b": None,
        "c": None,
        "d": None,
        "e": 12345678901234567890.0,
    }
