"""The exploratory study of the panel: quality, coverage, distributions and hypothesis tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from monthwise.functions.numeric import finite_or_null, safe_log1p
from monthwise.functions.rules import COUNT_UNIT, unit_label
from monthwise.operators import profiling, shapes, significance, targets
from monthwise.operators.cleaning import (
    apply_cutoff,
    first_shared_indicator,
    nonzero_medians,
    select_series,
    unpivot_measures,
)
from monthwise.operators.history import build_history
from monthwise.operators.ordering import keep_top_groups, value_counts, with_row_numbers
from monthwise.schemas import (
    KPI_REPORTS_SCHEMA,
    MEASURE_COLS,
    SERIES_KEY,
    SERIES_MONTH_KEY,
    SOURCE_SCHEMA,
    TARGET_COLS,
)
from monthwise.session import (
    map_concurrently,
    materialize,
    new_run_path,
    create_small_df,
)
from monthwise.sources.storage import next_version_path


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the panel's size, its numbers of agencies, indicators and months, and its date range."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.panel_overview(reports)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every source column and flag the constant ones."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.column_profile(reports, SOURCE_SCHEMA.names)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series months reported more than once, telling plain repeats from restatements."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.duplicate_reports(reports)


def records_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports on each month, to show when reporting starts, thins out or stops."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return value_counts(reports, ["yyyy_mm"])


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many agencies, indicators and series report in each year and overall."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.approx_distinct_series(reports)


def agency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each agency's size and reporting span, and how far the agencies' end dates lie apart."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.agency_coverage(reports)


def cutoff_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell how many rows the common end date removes, and rank the agencies by their loss."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.cutoff_impact(reports)


def top_agency_timelines(
    spark: SparkSession, data_dir: str, agencies: int = 10
) -> DataFrame:
    """Extract all reports of the largest agencies up to the common end date."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    largest = keep_top_groups(reports, "agency_name", agencies, "agency_rank")
    return apply_cutoff(largest).select(
        "report_id",
        "agency_rank",
        *SERIES_MONTH_KEY,
        finite_or_null("monthly_actual").alias("monthly_actual"),
    )


def indicator_timelines(
    spark: SparkSession,
    data_dir: str,
    indicator: str | None = None,
    agencies: Sequence[str] | None = None,
    only_actuals: bool = False,
) -> DataFrame:
    """Number the actuals and targets of one indicator in time order, for some or all agencies.

    The indicator defaults to the first that several agencies report. ``only_actuals`` leaves out
    reports without an actual, as training does.
    """
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    indicator = first_shared_indicator(reports) if indicator is None else indicator
    chosen = select_series(reports, indicator, agencies, only_actuals)
    return with_row_numbers(
        chosen, ["agency_name"], ["yyyy_mm", "report_id"], "seq"
    ).select(
        "report_id", *SERIES_KEY, "seq", "yyyy_mm", "monthly_actual", "monthly_target"
    )


def top_indicators_per_agency(
    spark: SparkSession, data_dir: str, indicators: int = 10
) -> DataFrame:
    """List each agency's most often reported indicators."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.top_indicators_per_agency(reports, indicators)


def shared_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the indicators on which agencies can be compared, with the agencies that report them."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.shared_indicators(reports)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue every agency's KPIs: size, fitness for modelling and whether they are percentages."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return profiling.series_catalog(reports)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give count, mean, deviation, extremes and exact quartiles of the four measures."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    figures = shapes.describe(unpivot_measures(reports), ["measure"])
    return (
        create_small_df(spark, zip(MEASURE_COLS), "measure string")
        .join(figures, "measure", "left")
        .fillna({"n": 0})
        .select(
            "measure",
            "n",
            "mean_value",
            "std_value",
            "min_value",
            "q1",
            "q2",
            "q3",
            "max_value",
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch the percentiles of the four measures per unit in a single pass."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    values = unpivot_measures(reports.withColumn("unit", unit_label()), ["unit"])
    return shapes.approx_percentiles(values, ["unit", "measure"], (1, 25, 50, 75, 99))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot figures for each measure by agency and unit."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    named = reports.dropna(subset=["agency_name"]).withColumn("unit", unit_label())
    return shapes.box_stats(
        unpivot_measures(named, ["agency_name", "unit"]),
        ["agency_name", "unit", "measure"],
    )


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Bin the measures of count-like indicators before and after the log transform."""
    scales = create_map(lit("raw"), col("value"), lit("log"), safe_log1p("value"))
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    counts = reports.filter(col("indicator_unit") == COUNT_UNIT)
    values = unpivot_measures(counts).select(
        "measure", explode(scales).alias("scale", "value")
    )
    return shapes.histogram(values, ["measure", "scale"], bins)


def measure_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Estimate the distribution curve of each log-scaled measure of count-like indicators."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    counts = reports.filter(col("indicator_unit") == COUNT_UNIT)
    values = unpivot_measures(counts).withColumn("value", safe_log1p("value"))
    return shapes.density(values, ["measure"], points)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate targets and actuals pairwise, on raw values and on log-scaled count-like indicators."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    raw = shapes.correlations(reports, {name: col(name) for name in MEASURE_COLS})
    counts = reports.filter(col("indicator_unit") == COUNT_UNIT)
    log = shapes.correlations(counts, {name: safe_log1p(name) for name in MEASURE_COLS})
    return raw.select(lit("raw").alias("scale"), "*").unionByName(
        log.withColumn("scale", lit("log"))
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the percentage indicators by month of the year."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return shapes.seasonal_profile(reports)


def series_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' skew before and after the log transform and mark the extremes of the change."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return shapes.flag_skew_reduction_extremes(shapes.series_skewness(reports))


def scale_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that reach each order of size, and choose the threshold for calling one large."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return shapes.count_series_above_thresholds(reports)


def target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every series' actuals against its targets year by year, to find targets missed month after month."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return targets.build_scorecard(
        build_history(reports, ["monthly_target", "desired_change"])
    )


def zero_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per unit how often targets are left at zero."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return targets.zero_target_audit(reports)


def indicator_target_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each indicator's median nonzero targets across agencies, which stand in for its unset ones."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return nonzero_medians(reports, ["indicator_unit", "indicator_name"], TARGET_COLS)


def zero_target_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate agencies against unset monthly targets, with all totals."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return targets.crosstab_with_margins(targets.count_target_states(reports))


def zero_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each agency's share of unset targets and mark the high, low and extreme ones."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return targets.classify_unset_rates(targets.count_target_states(reports))


def seasonality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every series for a month-of-year pattern."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return significance.seasonality_test(reports)


def zero_target_independence_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test whether leaving targets unset depends on the agency; writes observed and expected ``cells``."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    states = materialize(targets.count_target_states(reports))
    cells = significance.expected_counts(states, "agency_name", ["unset", "set"])
    folder = next_version_path(
        spark, f"{output or new_run_path(spark, 'independence')}/cells"
    )
    cells.write.parquet(folder)
    return significance.independence_test(spark.read.parquet(folder)).withColumnRenamed(
        "groups", "agencies"
    )


def skew_reduction_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the log transform reduces the skew of large series."""
    reports = spark.read.schema(KPI_REPORTS_SCHEMA).parquet(
        f"{data_dir}/kpi_reports.parquet"
    )
    return significance.skew_reduction_test(shapes.series_skewness(reports))


REPORT_SECTIONS = {
    "quality": (panel_overview, column_profile, duplicate_reports),
    "targets": (
        zero_target_audit,
        zero_target_crosstab,
        zero_target_rates,
        indicator_target_medians,
    ),
    "distributions": (
        describe_measures,
        box_stats,
        measure_histograms,
        measure_density,
        measure_correlations,
    ),
    "series": (series_catalog, seasonal_profile, series_skewness, scale_census),
    "coverage": (
        records_per_period,
        agency_coverage,
        top_indicators_per_agency,
        cutoff_impact,
    ),
    "tests": (seasonality_test, zero_target_independence_test, skew_reduction_test),
}


def explore_panel_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the whole study, write each table to ``<section>/<report_name>`` and return the table of contents."""
    output = output or new_run_path(spark, "exploration")

    def write(entry: tuple) -> tuple:
        section, report = entry
        folder = next_version_path(spark, f"{output}/{section}/{report.__name__}")
        report(spark, data_dir).write.parquet(folder)
        return (
            section,
            report.__name__,
            report.__doc__,
            spark.read.parquet(folder).count(),
        )

    entries = [
        (section, report)
        for section, reports in REPORT_SECTIONS.items()
        for report in reports
    ]
    schema = "section string, report_name string, purpose string, row_count long"
    return create_small_df(spark, map_concurrently(spark, write, entries), schema)
