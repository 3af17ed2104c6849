"""Test target encoding of each agency as its mean label over prior months."""

import datetime

import pytest
from pyspark.sql.functions import add_months, col, concat, lit, struct, when

from monthwise.models.examples import Examples
from monthwise.operators.features import HISTORY_FEATURES
from monthwise.sources.storage import require_version_path
from tests.support import month


def panel(spark, num_agencies):
    """Build a panel with one ten-month series per agency."""
    return spark.range(10 * num_agencies).select(
        concat(lit("Agency "), (col("id") % num_agencies).cast("string")).alias(
            "agency_name"
        ),
        lit("Trips").alias("indicator_name"),
        add_months(
            lit(datetime.date(2011, 1, 1)), (col("id") / num_agencies).cast("int")
        ).alias("yyyy_mm"),
        *(
            col("id").cast("double").alias(name)
            for name in ["actual", *HISTORY_FEATURES]
        ),
    )


def test_no_target_leakage_into_same_or_earlier_months(spark):
    def collect_encodings(df):
        return dict(
            Examples.of(df)
            .rows.select(struct("yyyy_mm", "agency_name"), "agency_mean")
            .collect()
        )

    def get_affected_months(month_index):
        perturbed_label = when(col("yyyy_mm") == month(month_index), 1e6).otherwise(
            col("actual")
        )
        encodings = collect_encodings(panel_df.withColumn("actual", perturbed_label))
        return {key.yyyy_mm for key, mean in encodings.items() if mean != baseline[key]}

    baseline = collect_encodings(panel_df := panel(spark, 3))
    assert (baseline[month(0), "Agency 1"], baseline[month(2), "Agency 1"]) == (
        0,
        (1 + 4) / 2,
    )
    assert get_affected_months(4) == set(map(month, range(5, 10)))
    # The last two months are the holdout.
    assert get_affected_months(8) == set()
