"""The registry of saved cross-series models: one row per saved version."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    max_by,
    when,
)

from monthwise.schemas import MODEL_REGISTRY_SCHEMA, SERIES_KEY
from monthwise.session import create_small_df
from monthwise.sources.storage import (
    current_version_path,
    next_version_path,
    require_version_path,
)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry, or return an empty DataFrame if nothing has been saved yet."""
    if current_version_path(spark, path) is None:
        return create_small_df(spark, [], MODEL_REGISTRY_SCHEMA)
    return spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(
        require_version_path(spark, path)
    )


def upsert_entries(entries: DataFrame, path: str) -> DataFrame:
    """Upsert entries by ``model_id`` and return the updated registry."""
    spark = entries.sparkSession
    unchanged_entries = read_registry(spark, path).join(
        entries, "model_id", "left_anti"
    )
    version_dir = next_version_path(spark, path)
    unchanged_entries.unionByName(entries.to(MODEL_REGISTRY_SCHEMA)).write.parquet(
        version_dir
    )
    return spark.read.schema(MODEL_REGISTRY_SCHEMA).parquet(version_dir)


def load_status() -> Column:
    """Return 'Missing' for no artifact, 'Failed' for an empty artifact or no features, otherwise 'Loaded'."""
    artifact_bytes = col("artifact_bytes")
    is_loadable = (artifact_bytes > 0) & (array_size("feature_cols") > 0)
    return (
        when(artifact_bytes.isNull(), "Missing")
        .when(is_loadable, "Loaded")
        .otherwise("Failed")
    )


def registry_status(registry: DataFrame) -> DataFrame:
    """Return each entry's status and whether it is the latest loadable version of its model."""
    served_id = F.max(when(load_status() == "Loaded", col("model_id"))).over(
        Window.partitionBy("model_name")
    )
    return registry.select(
        "model_id",
        "model_name",
        load_status().alias("status"),
        coalesce(array_size("feature_cols"), lit(0)).alias("num_features"),
        col("model_id").eqNullSafe(served_id).alias("is_served"),
    )


def available_models(
    reports: DataFrame, registry: DataFrame, fits: DataFrame
) -> DataFrame:
    """List the loadable cross-series models ('ML') and tuned per-series models ('TS') for each series."""
    series = reports.select(*SERIES_KEY).dropna().distinct()
    loadable_names = (
        registry.filter(load_status() == "Loaded")
        .agg(collect_set("model_name"))
        .scalar()
    )
    ml_models = series.withColumn("models", loadable_names).select(
        *SERIES_KEY,
        lit("ML").alias("model_type"),
        explode("models").alias("model_name"),
    )
    ts_models = fits.filter(col("stage") == "Tuned").select(
        *SERIES_KEY, lit("TS").alias("model_type"), "model_name"
    )
    return ml_models.unionByName(ts_models.distinct().join(series, SERIES_KEY))


def parameter_diff(registry: DataFrame) -> DataFrame:
    """Compare all parameters of each model's latest Baseline and latest Tuned versions."""
    stages = {"baseline": "Baseline", "tuned": "Tuned"}
    valid_params = coalesce(
        F.filter("params", lambda entry: entry["param"].isNotNull()), array()
    )
    latest_params = registry.groupBy("model_name").agg(
        *[
            max_by(valid_params, when(col("stage") == stage, col("model_id"))).alias(
                alias
            )
            for alias, stage in stages.items()
        ]
    )
    setting_cols = [
        get(F.filter(alias, lambda entry: entry["param"] == col("param")), 0)[
            "setting"
        ].alias(f"{alias}_setting")
        for alias in stages
    ]
    return (
        latest_params.dropna(subset=list(stages))
        .withColumn("param", explode(array_union("baseline.param", "tuned.param")))
        .select("model_name", "param", *setting_cols)
        .withColumn(
            "differs", ~col("baseline_setting").eqNullSafe(col("tuned_setting"))
        )
    )
