"""One-hot and mean encoding of categorical columns, using lookup tables that are reused for scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    lit,
    try_divide,
)

from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import value_counts, with_global_row_numbers
from monthwise.session import materialize, create_small_df

TOP_INDICATORS = 25
_OTHER = "OTHER"


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoder for a single string column.

    Encoding adds ``<name>_flag`` (the readable name of the active feature), ``<name>_position``
    (its 1-based vocabulary index) and ``<name>_one_hot`` (a sparse vector with a 1 at that index).
    Out-of-vocabulary values map to index 0. If ``top`` is set, these are values outside the ``top`` most
    frequent and are flagged ``<prefix>OTHER``. Otherwise they are values unseen during fitting and have a null flag.
    """

    source: str
    name: str
    prefix: str
    top: int | None = None

    def fit(self, df: DataFrame) -> DataFrame:
        """Build the vocabulary: each ``value``, its ``position`` by descending frequency and its ``flag``."""
        return self.fit_counts(value_counts(df, [self.source]))

    def fit_counts(self, aggregated_df: DataFrame) -> DataFrame:
        """Build the vocabulary from pre-aggregated rows weighted by ``row_count``."""
        values = aggregated_df.select(
            col(self.source).alias("value"), "row_count"
        ).dropna()
        counts = values.groupBy("value").agg(F.sum("row_count").alias("rows"))
        order_by = [desc("rows"), "value"]
        if self.top is None:
            ranked_df, _ = with_global_row_numbers(counts, order_by, "position")
        else:
            most_frequent = enumerate(
                (row.value for row in counts.orderBy(*order_by).take(self.top)), 1
            )
            ranked_df = create_small_df(
                aggregated_df.sparkSession, most_frequent, "position long, value string"
            ).coalesce(1)
        return ranked_df.select(
            "value", "position", concat(lit(self.prefix), "value").alias("flag")
        )

    def encode(self, df: DataFrame, vocabulary: DataFrame) -> DataFrame:
        flag_col = f"{self.name}_flag"
        position_col = f"{self.name}_position"
        default_flag = None if self.top is None else self.prefix + _OTHER
        lookup_df = vocabulary.select(
            col("value").alias(self.source),
            col("flag").alias(flag_col),
            col("position").alias(position_col),
        )
        encoded_df = skew_aware_join(df, lookup_df, [self.source], "left").withColumns(
            {
                flag_col: coalesce(flag_col, lit(default_flag)),
                position_col: coalesce(position_col, lit(0)),
            }
        )
        size = 1 + (vocabulary.count() if self.top is None else self.top)
        return with_one_hot(encoded_df, {position_col: size}).withColumnRenamed(
            f"{position_col}_one_hot", f"{self.name}_one_hot"
        )


@dataclass(frozen=True)
class MeanEncoding:
    """Mean (target) encoder that maps each ``source`` value to its mean ``label`` in a single feature, ``name``.

    The feature count is therefore independent of cardinality. Training rows are encoded from strictly
    earlier months to prevent label leakage. Null is treated as a separate category.
    """

    source: str
    label: str
    name: str

    def fit(self, labelled_df: DataFrame) -> DataFrame:
        """Compute the label count and sum per category and month, which bounds each category to one row per month."""
        agg_exprs = F.count(self.label).alias("examples"), F.sum(
            col(self.label).cast("double")
        ).alias("label_sum")
        return materialize(labelled_df.groupBy(self.source, "yyyy_mm").agg(*agg_exprs))

    def encode_history(self, labelled_df: DataFrame, totals: DataFrame) -> DataFrame:
        """Add the category's label count (``earlier_examples``) and mean label over prior months.

        Categories with no prior examples fall back to the overall mean of prior months, which is null in the first month.
        """

        def compute_prior_stats(df: DataFrame, *keys: str) -> DataFrame:
            prior_window = (
                Window.partitionBy(*keys)
                .orderBy("yyyy_mm")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            count = coalesce(F.sum("examples").over(prior_window), lit(0))
            mean = try_divide(F.sum("label_sum").over(prior_window), count)
            return df.select(
                *keys, "yyyy_mm", count.alias("earlier_examples"), mean.alias(self.name)
            )

        monthly_totals = totals.groupBy("yyyy_mm").agg(
            *(F.sum(name).alias(name) for name in ("examples", "label_sum"))
        )
        overall_means = compute_prior_stats(monthly_totals).select(
            "yyyy_mm", col(self.name).alias("_overall")
        )
        means = compute_prior_stats(totals, self.source).join(
            broadcast(overall_means), "yyyy_mm"
        )
        filled_means = means.withColumn(
            self.name, coalesce(self.name, "_overall")
        ).drop("_overall")
        return skew_aware_join(
            labelled_df, filled_means, [self.source, "yyyy_mm"], "left"
        )

    def final_means(self, totals: DataFrame) -> DataFrame:
        """Return each category's mean label over all months, along with the ``overall_mean`` across categories."""
        mean = try_divide(F.sum("label_sum"), F.sum("examples"))
        means = totals.groupBy(self.source).agg(mean.alias(self.name))
        return means.withColumn("overall_mean", totals.agg(mean).scalar())

    def encode(self, df: DataFrame, means: DataFrame) -> DataFrame:
        """Add the final mean to rows after the training period. Unseen categories fall back to the overall mean."""
        joined_df = skew_aware_join(
            df, means.select(self.source, self.name), [self.source], "left"
        )
        return joined_df.withColumn(
            self.name, coalesce(self.name, means.agg(F.max("overall_mean")).scalar())
        )


def with_one_hot(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """Add a sparse ``<column>_one_hot`` vector for each code column. Codes must be below the column's cardinality."""
    for name, size in cardinalities.items():
        # Declaring the cardinality in metadata lets the encoder skip a scan. It requires at least two categories.
        size, output_col = max(size, 2), f"{name}_one_hot"
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
        annotated_df = df.select(
            "*", col(name).alias("_code", metadata=nominal_metadata)
        )
        encoded_df = (
            OneHotEncoder(inputCol="_code", outputCol=output_col, dropLast=False)
            .fit(annotated_df)
            .transform(annotated_df)
        )
        df = encoded_df.drop("_code").withMetadata(
            output_col, {"ml_attr": {"num_attrs": size}}
        )
    return df
