"""Train/test splits and cross-validation folds for the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from monthwise.operators import features, splits
from monthwise.operators.history import build_history, observed
from monthwise.operators.ordering import with_global_row_numbers
from monthwise.schemas import KPI_REPORTS_SCHEMA, TARGET_COLS
from monthwise.session import new_run_path, create_small_df
from monthwise.sources.storage import next_version_path


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exclude: Sequence[str] = (),
    prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Select leakage-free features, split 80/20 chronologically and impute missing values with training medians.

    ``exclude`` and ``prefixes`` filter the features. Feature order and fill values are written to
    ``feature_list`` for later scoring.
    """
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    examples = features.examples(build_history(reports, TARGET_COLS))
    feature_cols = features.select_features(
        examples, [*features.EXCLUDED_FEATURES, *exclude], prefixes
    )
    numbered_df, row_count = with_global_row_numbers(
        examples, splits.TIME_ORDER, "row_no"
    )
    numbered_df = numbered_df.withColumn(
        "is_train", col("row_no") <= splits.train_row_count(row_count)
    )
    fill_values = features.fit_fill_values(
        numbered_df.filter(col("is_train")), TARGET_COLS
    )
    feature_rows = [
        (position, name, fill_values.get(name))
        for position, name in enumerate(feature_cols)
    ]
    feature_list = create_small_df(
        spark, feature_rows, "position int, feature string, fill_value double"
    )
    output = output or new_run_path(spark, "training-matrix")
    feature_list.coalesce(1).write.parquet(
        next_version_path(spark, f"{output}/feature_list")
    )
    return features.fill_features(numbered_df, fill_values).select(
        "report_id", "row_no", "is_train", col("actual").alias("label"), *feature_cols
    )


def holdout_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to train or test by fixed date, by date quantile and by per-series holdout."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    observations = observed(reports)
    split_df = splits.split_by_quantile(
        splits.split_by_date(observations, "by_date"), "by_quantile"
    )
    return splits.split_last_rows(split_df, "by_series", "report_id").select(
        "report_id", "by_date", "by_quantile", "by_series"
    )


def random_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Create a reproducible random 80/20 split of the reports, for use when dates are unreliable."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return splits.split_random(
        reports.select("report_id"), "is_test", "report_id", seed=seed
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, fold_counts: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Describe chronological expanding-window cross-validation folds over the full panel."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return splits.describe_expanding_folds(observed(reports), fold_counts)


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' training and test rows in every rolling-origin backtest split."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    observations = observed(reports)
    return splits.rolling_origin_sizes(
        observations, splits.RollingOrigins.of(observations)
    )
