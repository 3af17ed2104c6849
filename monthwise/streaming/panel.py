"""The current panel and its monthly volume, kept up to date as reports arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions.numeric import finite_or_null, is_finite
from monthwise.functions.rules import target_unset
from monthwise.schemas import KPI_REPORTS_SCHEMA, MEASURE_COLS, SERIES_MONTH_KEY
from monthwise.sources.storage import next_version_path, require_version_path
from monthwise.streaming.tables import (
    MAX_RUNS,
    BatchTable,
    PartitionedTable,
    month_partition,
    start,
)

_PANEL_SCHEMA = (
    "agency_name string, indicator_name string, yyyy_mm date, report_id long, received_at timestamp,"
    " monthly_actual double, monthly_target double, ytd_actual double, ytd_target double, versions long"
)


def maintain_panel(
    reports: DataFrame, path: str, every: str | None = None, max_runs: int = MAX_RUNS
) -> StreamingQuery:
    """Upsert a stream of reports into a panel table with one row per series and month.

    The report with the highest ID is kept, regardless of arrival order. Reports with a null key column are quarantined.
    """
    panel = _panel_table(reports.sparkSession, path, max_runs)
    quarantine = _quarantine_table(reports.sparkSession, path)
    has_complete_key = (
        col("agency_name").isNotNull()
        & col("indicator_name").isNotNull()
        & col("yyyy_mm").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_id, batch_df.filter(~has_complete_key))
        measures = [finite_or_null(name).alias(name) for name in MEASURE_COLS]
        valid_df = batch_df.filter(has_complete_key).select(
            *SERIES_MONTH_KEY, "report_id", "received_at", *measures
        )
        panel.upsert(batch_id, valid_df, _latest_report_aggs())

    return start(reports, path, process_batch, every)


def read_current_panel(spark: SparkSession, path: str) -> DataFrame:
    return _panel_table(spark, path).read()


def read_quarantined_reports(spark: SparkSession, path: str) -> DataFrame:
    return _quarantine_table(spark, path).read()


def maintain_monthly_volume(
    reports: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Publish running counts per reported month after each batch. The state is one row per calendar month."""
    counts = (
        reports.filter(col("yyyy_mm").isNotNull())
        .groupBy("yyyy_mm")
        .agg(
            count("*").alias("reports"),
            count_if(~is_finite("monthly_actual")).alias("missing_actuals"),
            count_if(target_unset()).alias("unset_targets"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.parquet(
            next_version_path(batch_df.sparkSession, f"{path}/volume")
        )

    return start(counts, path, write_batch, every, "complete")


def read_current_monthly_volume(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(require_version_path(spark, f"{path}/volume"))


def _latest_report_aggs() -> list[Column]:
    """Build aggregates that merge stored rows and new reports. Only stored rows have ``versions``, which never decreases."""
    return [
        F.max("report_id").alias("report_id"),
        *[
            max_by(name, "report_id").alias(name)
            for name in ("received_at", *MEASURE_COLS)
        ],
        (
            coalesce(F.max("versions"), lit(0)) + count_if(col("versions").isNull())
        ).alias("versions"),
    ]


def _panel_table(
    spark: SparkSession, path: str, max_runs: int = MAX_RUNS
) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{path}/panel",
        _PANEL_SCHEMA,
        month_partition(),
        SERIES_MONTH_KEY,
        max_runs,
    )


def _quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/quarantine", KPI_REPORTS_SCHEMA.toDDL())
