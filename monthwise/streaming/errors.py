"""Forecast errors, emitted as soon as both the forecast and the actual have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions.numeric import is_finite
from monthwise.operators.history import observed
from monthwise.schemas import INTERVAL_COLS, SERIES_MONTH_KEY
from monthwise.streaming.tables import (
    BatchTable,
    PartitionedTable,
    month_partition,
    start,
)

_REPORT_COLS = [*SERIES_MONTH_KEY, "report_id", "monthly_actual"]
_POINT_COLS = [
    *SERIES_MONTH_KEY,
    "point_id",
    "model_name",
    "step",
    "prediction",
    *INTERVAL_COLS,
]
_PAIRS_SCHEMA = "point_id long, report_id long, model_name string, step int, residual double, band_state string"


def match_forecast_errors(
    reports: DataFrame, points: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally join forecast points to reports on series and month, appending one row per pair.

    A pair is emitted in the micro-batch where its second side arrives: new reports are joined to all
    points seen so far, and new points are joined to reports from earlier batches.
    """
    spark = reports.sparkSession
    forecasts = points.filter(is_finite("prediction")).select(*_POINT_COLS)
    combined = (
        observed(reports)
        .select(*_REPORT_COLS)
        .unionByName(forecasts, allowMissingColumns=True)
    )
    arrivals_table = PartitionedTable(
        spark, f"{path}/arrivals", combined.schema.toDDL(), month_partition()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def emit_pairs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            _pairs_table(spark, path).append(
                batch_id, _join_new_pairs(existing_df, new_df)
            )
            return new_df

        arrivals_table.add(batch_id, batch_df, emit_pairs)

    return start(combined, path, process_batch, every)


def read_forecast_errors(spark: SparkSession, path: str) -> DataFrame:
    return _pairs_table(spark, path).read()


def _join_new_pairs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return pairs with at least one new side, using a single join. Both sides grow, so neither is broadcast."""
    combined = existing_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    reports = combined.filter(col("report_id").isNotNull()).select(
        *_REPORT_COLS, is_new.alias("is_new_report")
    )
    points = combined.filter(col("point_id").isNotNull()).select(
        *_POINT_COLS, is_new.alias("is_new_point")
    )
    pairs = points.join(reports.hint("merge"), SERIES_MONTH_KEY).filter(
        col("is_new_report") | col("is_new_point")
    )
    actual = col("monthly_actual")
    band_state = (
        when(~(is_finite("lower_bound") & is_finite("upper_bound")), "no band")
        .when(actual < col("lower_bound"), "below")
        .when(actual > col("upper_bound"), "above")
        .otherwise("inside")
    )
    residual = (actual - col("prediction")).alias("residual")
    return pairs.select(
        "point_id",
        "report_id",
        "model_name",
        "step",
        residual,
        band_state.alias("band_state"),
    )


def _pairs_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/pairs", _PAIRS_SCHEMA)
