"""Linear model scoring using native Spark expressions built from the coefficients."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    forall,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from monthwise.functions.metrics import mape, regression_metrics
from monthwise.functions.numeric import (
    array_mean,
    dot,
    finite_or_null,
    is_finite,
    sum_columns,
)
from monthwise.operators.features import HISTORY_FEATURES
from monthwise.operators.joins import skew_aware_join

MAX_MISSING_TO_EVALUATE = 0.5


@dataclass(frozen=True)
class SavedLinearModel:
    """A linear model from the registry, with coefficients on unscaled features."""

    model_id: int
    intercept: float
    terms: Sequence[tuple[str | None, float | None]]

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Build the prediction expression. Features not provided and null coefficients contribute 0."""
        weighted_terms = [
            weight * features[name]
            for name, weight in self.terms
            if name in features and weight is not None
        ]
        return sum_columns([lit(self.intercept), *weighted_terms])


@dataclass(frozen=True)
class ScenarioPolicy:
    """Fallback values and confidence thresholds for scoring what-if requests."""

    default_prediction: float = 85.0
    averaged_inputs: int = 3
    statistical_mae: float = 50_000.0
    emergency_mae: float = 100_000.0
    high_confidence_below: float = 20_000.0
    medium_confidence_below: float = 50_000.0


def has_coefficients() -> Column:
    return col("intercept").isNotNull() & col("coefficients").isNotNull()


def is_valid_linear_model() -> Column:
    """Check for a finite intercept, at least one feature and one finite coefficient per feature."""
    num_features = array_size("feature_cols")
    has_valid_shape = (num_features > 0) & (array_size("coefficients") == num_features)
    return is_finite("intercept") & has_valid_shape & forall("coefficients", is_finite)


def get_latest_linear_model(
    registry_df: DataFrame, is_usable: Column, model_name: str = "linear"
) -> SavedLinearModel | None:
    row = (
        registry_df.filter((col("model_name") == model_name) & is_usable)
        .orderBy(desc("model_id"))
        .first()
    )
    if row is None:
        return None
    return SavedLinearModel(
        row.model_id, row.intercept, list(zip(row.feature_cols or [], row.coefficients))
    )


def score_examples(examples_df: DataFrame, model: SavedLinearModel | None) -> DataFrame:
    """Add ``model_id``, ``prediction`` and ``residual``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return score_examples(examples_df, SavedLinearModel(0, math.nan, [])).limit(0)
    prediction = model.predict({name: col(name) for name in HISTORY_FEATURES})
    scored_df = examples_df.withColumns(
        {"model_id": lit(model.model_id).cast("long"), "prediction": prediction}
    )
    return scored_df.withColumn("residual", col("actual") - col("prediction"))


def align_linear_models(
    registry_df: DataFrame, features: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Return the valid linear models, with their ``weights`` in the order of ``features``.

    ``is_usable`` is false when more than half of a model's features are in ``missing_features``.
    """

    def get_weight(feature: Column) -> Column:
        feature_mask = transform(
            "feature_cols", lambda name: name.eqNullSafe(feature).cast("double")
        )
        return dot(feature_mask, "coefficients")

    available_features = lit(list(features))
    missing_features = F.filter(
        "feature_cols",
        lambda name: name.isNull() | ~array_contains(available_features, name),
    )
    return registry_df.filter(is_valid_linear_model()).select(
        "model_id",
        "model_name",
        "intercept",
        transform(available_features, get_weight).alias("weights"),
        missing_features.alias("missing_features"),
        (
            size(missing_features) <= MAX_MISSING_TO_EVALUATE * size("feature_cols")
        ).alias("is_usable"),
    )


def evaluate_linear_models(
    examples_df: DataFrame,
    aligned_models_df: DataFrame,
    features: Sequence[str] = HISTORY_FEATURES,
) -> DataFrame:
    """Compute regression metrics for every usable model in a single pass over the examples."""
    model_struct = struct("model_id", "model_name", "intercept", "weights")
    models = (
        aligned_models_df.filter(col("is_usable"))
        .agg(collect_list(model_struct))
        .scalar()
    )
    prediction = sum_columns(
        [
            col("intercept"),
            *[col("weights")[i] * col(name) for i, name in enumerate(features)],
        ]
    )
    return (
        examples_df.withColumn("models", models)
        .select("actual", *features, inline("models"))
        .withColumn("prediction", prediction)
        .groupBy("model_id", "model_name")
        .agg(*regression_metrics(), mape(zeros="unit").alias("mape"))
    )


def score_scenarios(
    requests_df: DataFrame,
    registry_df: DataFrame,
    policy: ScenarioPolicy = ScenarioPolicy(),
) -> DataFrame:
    """Score what-if requests, deduplicate them by ``request_id``, and add status and confidence labels."""
    usable_df = registry_df.filter((col("artifact_bytes") > 0) & has_coefficients())
    models_df = usable_df.select("model_id", "intercept", "coefficients", "test_mae")
    has_model = col("intercept").isNotNull()
    inputs = coalesce("inputs", array())
    # The result is null if an operand is null or non-finite, or if the array lengths differ.
    result = finite_or_null(
        when(has_model, col("intercept") + dot("coefficients", inputs))
        .when(
            size(inputs) >= policy.averaged_inputs,
            array_mean(F.slice(inputs, 1, policy.averaged_inputs)),
        )
        .otherwise(policy.default_prediction)
    )
    scored_df = (
        skew_aware_join(requests_df, models_df, ["model_id"], "left")
        .select(
            "request_id",
            result.alias("result"),
            has_model.alias("has_model"),
            "test_mae",
        )
        .dropDuplicates(["request_id"])
    )

    def select_by_status(emergency, success, statistical) -> Column:
        return (
            when(col("result").isNull(), emergency)
            .when(col("has_model"), success)
            .otherwise(statistical)
        )

    expected_mae = select_by_status(
        policy.emergency_mae, finite_or_null("test_mae"), policy.statistical_mae
    )
    return scored_df.select(
        "request_id",
        coalesce("result", lit(policy.default_prediction)).alias("prediction"),
        expected_mae.alias("expected_mae"),
        select_by_status("Emergency Fallback", "Success", "Statistical Fallback").alias(
            "status"
        ),
        when(expected_mae < policy.high_confidence_below, "High")
        .when(expected_mae < policy.medium_confidence_below, "Medium")
        .otherwise("Low")
        .alias("confidence"),
    )
