"""Time-ordered training data and fitted feature sets for cross-series models."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from monthwise.functions.numeric import is_finite
from monthwise.operators import splits
from monthwise.operators.encoding import TOP_INDICATORS, MeanEncoding, with_one_hot
from monthwise.operators.features import (
    HISTORY_FEATURES,
    align_features,
    fill_features,
    fit_fill_values,
)
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import top_values, with_global_row_numbers
from monthwise.operators.splits import Fold
from monthwise.schemas import SERIES_MONTH_KEY, TARGET_COLS
from monthwise.session import materialize
from monthwise.sources.storage import require_version_path

EXAMPLE_COLUMNS = ["position", *SERIES_MONTH_KEY, "actual"]
AGENCY_MEAN = MeanEncoding("agency_name", "actual", "agency_mean")
AGENCY = "agency_code"
INDICATOR = "indicator_code"


@dataclass(frozen=True)
class FeatureSet:
    """A model's features in training order, with the fitted state needed to recompute them for scoring.

    If ``indicators`` is set, the indicator is a categorical feature and ``agencies`` is a lookup table of each
    agency's mean label, or its category code if ``agency_count`` is nonzero. Unknown names map to code 0.
    """

    numeric: Sequence[str]
    fill_values: Mapping[str, float] = field(default_factory=dict)
    indicators: Sequence[str] | None = None
    agency_count: int = 0
    agencies: DataFrame | None = None

    @property
    def categories(self) -> dict[str, int]:
        """The cardinality of each categorical feature."""
        if self.indicators is None:
            return {}
        return ({AGENCY: self.agency_count + 1} if self.agency_count else {}) | {
            INDICATOR: len(self.indicators) + 1
        }

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categories]

    def prepare(self, df: DataFrame, max_missing: float = 0.0) -> DataFrame:
        """Impute and encode features. Missing columns default to 0, up to a ``max_missing`` fraction of features."""
        if self.indicators is not None:
            indicator_code = array_position(
                lit(list(self.indicators)).cast("array<string>"), col("indicator_name")
            )
            codes = {
                name: indicator_code if name == INDICATOR else col(name)
                for name in self.categories
            }
            df = skew_aware_join(
                df.drop(*codes, AGENCY_MEAN.name),
                self.agencies,
                ["agency_name"],
                "left",
            ).withColumns(
                {
                    name: coalesce(code, lit(0)).cast("int")
                    for name, code in codes.items()
                }
            )
        return fill_features(
            align_features(df, self.names, max_missing), self.fill_values
        )

    def save(self, model_dir: str) -> dict:
        """Write the agency lookup table to ``model_dir`` and return the remaining fields for the model card."""
        if self.agencies is not None:
            self.agencies.write.parquet(f"{model_dir}/agencies")
        return {name: value for name, value in vars(self).items() if name != "agencies"}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> "FeatureSet":
        if metadata.get("indicators") is None:
            return cls(**metadata)
        return cls(
            **metadata,
            agencies=spark.read.parquet(
                require_version_path(spark, f"{model_dir}/agencies")
            ),
        )


@dataclass(frozen=True)
class Examples:
    """Labelled rows indexed by ``position`` from 1 to ``count``. The first ``n_train`` form the training set."""

    rows: DataFrame
    features: FeatureSet
    count: int
    n_train: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        history_only: bool = False,
        test_fraction: float = splits.TEST_FRACTION,
        test_start: datetime.date | None = None,
        reserve_validation: bool = False,
        agency_effects: bool = False,
    ) -> "Examples":
        """Split a feature table labelled by ``actual`` chronologically, by fraction or at ``test_start``.

        Unless ``history_only`` is set, target, agency and indicator features are added to the lag and calendar
        features. Fill values, the indicator vocabulary and agency means are fitted on training rows only.
        ``reserve_validation`` also excludes the last sixth of those rows, the validation set for early stopping.

        ``agency_effects`` gives linear models one coefficient per agency instead of mean encoding. Such a model
        grows with the number of agencies and is held on the driver, so it suits thousands of agencies at most.
        """
        numeric_cols = (
            HISTORY_FEATURES
            if history_only
            else [*HISTORY_FEATURES, *(c for c in TARGET_COLS if c in df.columns)]
        )
        order_by = [*splits.TIME_ORDER, *(["row_id"] if "row_id" in df.columns else [])]
        labelled_df = df.filter(is_finite("actual")).select(
            *order_by, "actual", *numeric_cols
        )
        indexed_df, count = with_global_row_numbers(labelled_df, order_by, "position")
        if test_start is None:
            n_train = splits.train_row_count(count, test_fraction)
        else:
            n_train = indexed_df.filter(col("yyyy_mm") < test_start).count()
        if history_only:
            return cls(indexed_df, FeatureSet(numeric_cols), count, n_train)
        is_fit_row = col("position") <= (
            splits.fit_row_count(n_train) if reserve_validation else n_train
        )
        fit_df = indexed_df.filter(is_fit_row)
        fill_values = fit_fill_values(
            fit_df, [name for name in numeric_cols if name in TARGET_COLS]
        )
        indicators = top_values(fit_df, "indicator_name", TOP_INDICATORS)
        if agency_effects:
            agencies, agency_count = with_global_row_numbers(
                fit_df.select("agency_name").distinct(), ["agency_name"], AGENCY
            )
            features = FeatureSet(
                numeric_cols,
                fill_values,
                indicators,
                agency_count,
                materialize(agencies),
            )
            return cls(
                materialize(features.prepare(indexed_df)), features, count, n_train
            )

        mean_col = AGENCY_MEAN.name
        totals = AGENCY_MEAN.fit(fit_df)
        means = materialize(AGENCY_MEAN.final_means(totals))
        fill_values[mean_col] = means.agg(F.max("overall_mean")).first()[0] or 0.0
        features = FeatureSet(
            [*numeric_cols, mean_col],
            fill_values,
            indicators,
            agencies=means.drop("overall_mean"),
        )
        encoded_df = AGENCY_MEAN.encode_history(indexed_df, totals).select(
            *indexed_df.columns, col(mean_col).alias("_so_far")
        )
        # The first month has no prior data. Fill it with a constant, as anything else would leak future labels.
        agency_mean = when(is_fit_row, coalesce("_so_far", lit(0.0))).otherwise(
            col(mean_col)
        )
        prepared_df = (
            features.prepare(encoded_df)
            .withColumn(mean_col, agency_mean)
            .drop("_so_far")
        )
        return cls(materialize(prepared_df), features, count, n_train)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(col("position") <= self.n_train)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(col("position") > self.n_train)

    @property
    def holdout_fold(self) -> Fold:
        return splits.holdout_fold(self.n_train, self.count)

    def folds(self, k: int, blocked: bool = False) -> list[Fold]:
        """Split the training set into k expanding-window folds, or blocked folds that also train on later rows."""
        folds = (splits.blocked_folds if blocked else splits.expanding_folds)(
            self.n_train, k
        )
        if not folds:
            raise ValueError(
                f"{self.n_train} training examples are too few for {k} folds."
            )
        return folds

    def in_folds(self, folds: Sequence[Fold]) -> DataFrame:
        """Replicate each row for every fold that trains or tests on it, adding ``fold_no`` and ``is_train``."""
        bounds = [
            struct(
                lit(fold.fold_no).alias("fold_no"),
                lit(fold.train_end).cast("long").alias("_train_end"),
                lit(fold.test_start).cast("long").alias("_test_start"),
                lit(fold.test_end).cast("long").alias("_test_end"),
            )
            for fold in folds
        ]
        position = col("position")
        is_test = position.between(col("_test_start"), col("_test_end"))
        return (
            self.rows.select("*", inline(array(*bounds)))
            .filter(is_test | (position <= col("_train_end")))
            .select(*self.rows.columns, "fold_no", (~is_test).alias("is_train"))
        )


def assemble_features(
    df: DataFrame, numeric_exprs: Sequence[Column], cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add a ``_features`` vector of the numeric values followed by the sparse one-hot encoded categoricals."""
    numeric_cols = {f"_value{i}": expr for i, expr in enumerate(numeric_exprs)}
    encoded_df = with_one_hot(df.withColumns(numeric_cols), cardinalities)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *(f"{name}_one_hot" for name in cardinalities)],
        outputCol="_features",
    )
    assembled_df = assembler.transform(encoded_df)
    # Drop per-attribute metadata, which would grow with the number of agencies and be serialized with every task.
    return assembled_df.withMetadata(
        "_features",
        {"ml_attr": {"num_attrs": len(numeric_cols) + sum(cardinalities.values())}},
    )
