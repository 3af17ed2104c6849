"""Test the CLI and the report job that writes all exploratory tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from monthwise import cli
from monthwise.plans import exploration
from monthwise.sources.storage import require_version_path
from monthwise.streaming.panel import read_current_monthly_volume
from tests.support import make_arrow_table, make_reports, write_tables


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.discover_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_parquet_result_is_unversioned_and_never_overwritten(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", kpi_reports=make_reports(Trips=[1, 2, 3]))
    arguments = [
        "run",
        "records_per_period",
        "--data",
        data_dir,
        "--result",
        str(tmp_path / "out.parquet"),
    ]
    cli.main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(arguments)
    assert spark.read.parquet(str(tmp_path / "out.parquet")).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "box_stats", "bins=3"],
        ["stream", "errors", "--reports", "a", "--output", "b"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_stream_stops_after_processing_available_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("kpi_reports", make_reports(a=[1, 2], b=[3])),
        tmp_path / "landing" / "first.parquet",
    )
    cli.main(
        [
            "stream",
            "volume",
            "--reports",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert sorted(
        row.reports
        for row in read_current_monthly_volume(spark, str(tmp_path / "out")).collect()
    ) == [1, 2]


def test_exploration_report_writes_all_tables_in_manifest(spark, awkward_dir, tmp_path):
    manifest = exploration.explore_panel_report(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert len(manifest) == sum(map(len, exploration.REPORT_SECTIONS.values()))
    for section, name, description, row_count in manifest:
        output_df = spark.read.parquet(
            require_version_path(spark, f"{tmp_path}/{section}/{name}")
        )
        assert description and output_df.count() == row_count > 0
