"""Parsing of JSON metric documents nested by training stage, model and metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from monthwise.functions.numeric import finite_or_null


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add ``stages``, a map from stage to its models; null unless the input is exactly one JSON object."""
    # The JSON parser stops after the first complete value. Requiring a sentinel field after the
    # document makes it reject trailing text as well.
    wrapped_json = try_parse_json(
        concat(lit('{"document":'), "metrics_json", lit(',"complete":true}'))
    )
    envelope = try_variant_get(
        wrapped_json, "$", "struct<document: map<string, variant>, complete: boolean>"
    )
    return documents.withColumn("stages", envelope).withColumn(
        "stages", when(col("stages.complete"), col("stages.document"))
    )


def get_malformed_documents(parsed_df: DataFrame) -> DataFrame:
    raw_json = col("metrics_json")
    reason = (
        when(raw_json.isNull(), "missing")
        .when(trim(raw_json) == "", "empty")
        .otherwise("malformed")
    )
    return parsed_df.filter(col("stages").isNull()).select(
        "run_id", reason.alias("reason"), raw_json
    )


def flatten_metrics(parsed_df: DataFrame) -> DataFrame:
    """Flatten to one row per run, stage, model and metric; ``value`` is null for non-numeric entries."""
    stages = parsed_df.select("run_id", explode("stages").alias("stage", "entry"))
    models = stages.select(
        "run_id",
        "stage",
        explode(_variant_to_map("entry")).alias("model_name", "entry"),
    )
    metrics = models.select(
        "run_id",
        "stage",
        "model_name",
        explode(_variant_to_map("entry")).alias("metric", "entry"),
    )
    # Cast via JSON text so strings and booleans become null; a direct cast would coerce them to numbers.
    return metrics.withColumn(
        "value", finite_or_null(to_json("entry").try_cast("double"))
    ).drop("entry")


def _variant_to_map(col_name: str) -> Column:
    return try_variant_get(col_name, "$", "map<string, variant>")
