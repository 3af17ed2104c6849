"""Compare models by their logged backtest errors.

Model rankings apply window functions to one aggregated row per model, never to the raw results log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from monthwise.functions.distributions import student_critical_value
from monthwise.functions.numeric import (
    finite_or_null,
    gain_pct,
    is_finite,
    percent,
    round_significant,
)
from monthwise.operators.joins import with_totals
from monthwise.operators.ordering import latest_per_group, top_per_group
from monthwise.operators.shapes import describe
from monthwise.schemas import ERROR_METRIC_COLS

KPI_KEYS = ["agency_name", "kpi_name"]
MODEL_KEYS = ["model_type", "model_name"]


def filter_results(
    results: DataFrame,
    model_types: Sequence[str] | None = None,
    model_names: Sequence[str] | None = None,
    kpi_names: Sequence[str] | None = None,
    mape_below: float | None = None,
) -> DataFrame:
    """Return the runs that match all filters. Filters set to None are ignored."""
    for name, allowed_values in (
        ("model_type", model_types),
        ("model_name", model_names),
        ("kpi_name", kpi_names),
    ):
        if allowed_values is not None:
            results = results.filter(col(name).isin(*allowed_values))
    return (
        results
        if mape_below is None
        else results.filter(is_finite("mape") & (col("mape") < mape_below))
    )


def unpivot_error_metrics(
    results: DataFrame, ids: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Unpivot to one ``(metric, value)`` row per run and error metric."""
    return results.unpivot(list(ids), ERROR_METRIC_COLS, "metric", "value")


def mean_mae(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of ``runs`` and mean ``mae`` per group, using only runs with a finite MAE."""
    return (
        results.filter(is_finite("mae"))
        .groupBy(*keys)
        .agg(count("*").alias("runs"), avg("mae").alias("mae"))
    )


def model_summary(results: DataFrame, confidence_level: float = 0.95) -> DataFrame:
    """Summarize errors per model and metric, with a confidence interval for the mean and a rank by mean."""
    keys = [*MODEL_KEYS, "metric"]
    mean = col("mean_value")
    margin = (
        student_critical_value(confidence_level, col("n") - 1)
        * col("std_value")
        / sqrt("n")
    )
    rank_window = Window.partitionBy("metric").orderBy(F.round(mean, 1))
    return describe(unpivot_error_metrics(results), keys, {"median_value": 0.5}).select(
        *keys,
        "n",
        mean,
        "std_value",
        "median_value",
        "min_value",
        "max_value",
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high"),
        ((F.rank().over(rank_window) + count("*").over(rank_window)) / 2).alias(
            "mean_rank"
        ),
    )


def metric_breakdown(results: DataFrame) -> DataFrame:
    """Compute each model's mean errors by KPI and by split in a single scan."""
    labelled_df = results.withColumns(
        {"kpi": col("kpi_name"), "split": col("split_id").cast("string")}
    )
    return (
        labelled_df.unpivot(
            ["model_name", *ERROR_METRIC_COLS],
            ["kpi", "split"],
            "breakdown",
            "group_label",
        )
        .groupBy("breakdown", "group_label", "model_name")
        .agg(
            count("*").alias("runs"),
            *[
                avg(finite_or_null(name)).alias(f"mean_{name}")
                for name in ERROR_METRIC_COLS
            ],
        )
    )


def model_ranking(results: DataFrame) -> DataFrame:
    """Rank models by ascending mean MAE."""
    rank_window = Window.orderBy("mae", "model_name")
    return mean_mae(results, ["model_name"]).withColumn(
        "mae_rank", row_number().over(rank_window)
    )


def relative_performance(results: DataFrame, baseline: str) -> DataFrame:
    """Return each model's mean MAE and percentage improvement over ``baseline`` (null if the baseline has no runs)."""
    means = mean_mae(results, ["model_name"])
    baseline_mae = (
        means.filter(col("model_name") == baseline).agg(F.max("mae")).scalar()
    )
    return means.withColumn("gain_pct", gain_pct(baseline_mae, "mae"))


def final_report(results: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return a one-row summary of the evaluation scope, the best model in ``ranking`` and the best model family."""
    is_ml = col("model_type") == "ML"
    is_ts = col("model_type") == "TS"
    ml_mae = avg(when(is_ml, finite_or_null("mae")))
    ts_mae = avg(when(is_ts, finite_or_null("mae")))
    scope_aggs = {
        "runs": count("*"),
        "kpis": count_distinct("kpi_name"),
        "splits": count_distinct("split_id"),
        "ml_models": count_distinct(when(is_ml, col("model_name"))),
        "ts_models": count_distinct(when(is_ts, col("model_name"))),
        "mean_n_train": avg("n_train"),
        "mean_n_test": avg("n_test"),
    }
    family_aggs = {
        "ml_mae": ml_mae,
        "ts_mae": ts_mae,
        "ml_gain_pct": gain_pct(ts_mae, ml_mae),
        "winner": when(ml_mae < ts_mae, "ML").when(ml_mae >= ts_mae, "TS"),
    }
    best_df = ranking.agg(
        min_by("model_name", "mae_rank").alias("best_model"),
        F.min("mae").alias("best_mae"),
        gain_pct(F.max("mae"), F.min("mae")).alias("gain_over_worst_pct"),
    )
    summary = results.agg(
        *[expr.alias(name) for name, expr in (scope_aggs | family_aggs).items()]
    )
    return with_totals(summary, best_df).select(
        *scope_aggs, *best_df.columns, *family_aggs
    )


def champion_models(results: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return each series' best model, its improvement over the runner-up and the first step of its latest forecast."""
    order_by = [round_significant("mae", 9), "model_name"]
    top_models = top_per_group(
        mean_mae(results, [*KPI_KEYS, "model_name"]), KPI_KEYS, order_by, 2, "place"
    )
    pivoted_df = top_models.groupBy(*KPI_KEYS).agg(
        *[
            F.max(when(col("place") == rank, col(source_col))).alias(prefix + suffix)
            for rank, prefix in enumerate(("champion", "runner_up"), 1)
            for source_col, suffix in (("model_name", ""), ("mae", "_mae"))
        ]
    )
    forecast_struct = struct(col("yyyy_mm").alias("forecast_month"), "prediction")
    forecast_sort_key = struct("origin_month", -col("step"), "point_id")
    latest_forecasts = (
        forecasts.filter(is_finite("prediction"))
        .groupBy(
            "agency_name",
            col("indicator_name").alias("kpi_name"),
            col("model_name").alias("champion"),
        )
        .agg(max_by(forecast_struct, forecast_sort_key).alias("forecast"))
    )
    lead_pct = gain_pct("runner_up_mae", "champion_mae").alias("lead_pct")
    return pivoted_df.join(latest_forecasts, [*KPI_KEYS, "champion"], "left").select(
        *pivoted_df.columns, lead_pct, "forecast.*"
    )


def combine_results(registry: DataFrame, results: DataFrame) -> DataFrame:
    """Union the latest holdout MAE of each saved model with the mean MAE of each backtested model."""
    latest_models = latest_per_group(
        registry.filter(is_finite("test_mae")), ["model_name"], "model_id", ["test_mae"]
    )
    holdout = latest_models.select(
        lit("holdout").alias("source_name"),
        when(col("model_name").contains("stack"), "Ensemble")
        .otherwise("ML")
        .alias("family"),
        "model_name",
        col("test_mae").alias("mae"),
    )
    backtest = mean_mae(results, MODEL_KEYS).select(
        lit("backtest").alias("source_name"),
        col("model_type").alias("family"),
        "model_name",
        "mae",
    )
    return holdout.unionByName(backtest)


def leaderboard(entries: DataFrame) -> DataFrame:
    """Rank entries by MAE and compare each with the next-ranked, best and worst entries."""
    rank_window = Window.orderBy("mae", "source_name", "family", "model_name")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mae = col("mae")
    best_mae = F.min("mae").over(unbounded_window)
    worst_mae = F.max("mae").over(unbounded_window)
    ranked_df = entries.select(
        "*",
        row_number().over(rank_window).alias("mae_rank"),
        gain_pct(lead(mae).over(rank_window), mae).alias("lead_pct"),
        gain_pct(worst_mae, mae).alias("gain_over_worst_pct"),
        try_divide(worst_mae, mae).alias("times_better"),
        try_divide(mae, best_mae).alias("ratio_to_best"),
        (mae - best_mae).alias("gap_to_best"),
    )
    return ranked_df.withColumns(
        {
            flag_col: col("mae_rank")
            == F.min("mae_rank").over(Window.partitionBy(partition_col))
            for flag_col, partition_col in (
                ("best_in_family", "family"),
                ("best_in_source", "source_name"),
            )
        }
    )


def validate_reported_errors(
    registry: DataFrame, results: DataFrame, tolerance_pct: float = 20
) -> DataFrame:
    """Check whether each saved model's mean backtest MAE is within ``tolerance_pct`` of its reported holdout MAE."""
    reported_df = registry.filter(is_finite("test_mae") & (col("test_mae") > 0))
    difference_pct = percent(F.abs(col("mae") - col("test_mae")), "test_mae")
    status = when(difference_pct <= tolerance_pct, "validated").when(
        difference_pct > tolerance_pct, "not validated"
    )
    return reported_df.join(
        mean_mae(results, ["model_name"]), "model_name", "left"
    ).select(
        "model_id",
        "model_name",
        col("test_mae").alias("claimed_mae"),
        coalesce("runs", lit(0)).alias("runs"),
        col("mae").alias("observed_mae"),
        difference_pct.alias("difference_pct"),
        status.otherwise("no results").alias("status"),
    )


def pair_runs(results: DataFrame, model_name: str, model_type: str = "ML") -> DataFrame:
    """Join one model's ``mae`` to each ``other_model``'s ``other_mae`` on series and split.

    Repeated runs are deduplicated by keeping the lowest MAE.
    """
    join_keys = [*KPI_KEYS, "split_id"]
    errors = (
        results.filter((col("model_type") == model_type) & is_finite("mae"))
        .groupBy(*join_keys, "model_name")
        .agg(F.min("mae").alias("mae"))
    )
    is_selected_model = col("model_name") == model_name
    other_errors = errors.filter(~is_selected_model).withColumnsRenamed(
        {"model_name": "other_model", "mae": "other_mae"}
    )
    return other_errors.join(
        errors.filter(is_selected_model).drop("model_name"), join_keys
    )
