"""Hypothesis tests. The statistics are Spark aggregates; only scalar p-values are computed in Python.

Rank tests first aggregate large groups to distinct values with counts, so ties add no overhead, and rank
those with distributed cumulative sums. They use the normal approximation at every sample size.
Counts are cast to double before they are multiplied, as n**3 overflows a long at about two million.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    month,
    rank,
    sqrt,
    struct,
    try_divide,
    when,
)

from monthwise.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    closed_form_chi_square_p_value,
    student_p_value,
)
from monthwise.functions.numeric import (
    stddev,
    finite_or_null,
    gain_pct,
    label_by_threshold,
    is_finite,
    sum_columns,
    variance,
)
from monthwise.operators.joins import skew_aware_join, with_totals
from monthwise.operators.ordering import (
    apply_by_group_size,
    hash_prefixed_keys,
    with_tied_ranks,
)
from monthwise.operators.quantiles import exact_quantiles
from monthwise.operators.shapes import large_series_threshold
from monthwise.schemas import SERIES_KEY
from monthwise.session import materialize

SIGNIFICANCE_LEVEL = 0.05
MIN_SKEW_PAIRS = 6


def is_significant(p_value: str = "p_value") -> Column:
    return coalesce(col(p_value) < SIGNIFICANCE_LEVEL, lit(False))


def seasonality_test(reports: DataFrame) -> DataFrame:
    """Run the tie-corrected Kruskal-Wallis test across the calendar months of each series.

    A month needs at least two values to be included, and a series needs at least three such months.
    """
    actual = when(col("yyyy_mm").isNotNull(), finite_or_null("monthly_actual"))
    observations = reports.dropna(subset=SERIES_KEY).select(
        *SERIES_KEY, month("yyyy_mm").alias("month"), actual.alias("value")
    )
    month_counts = observations.groupBy(*SERIES_KEY, "month").agg(
        count("value").alias("size")
    )
    is_eligible = col("size") >= 2
    series_stats = materialize(
        month_counts.groupBy(*SERIES_KEY).agg(
            bit_or(when(col("size") == 1, (2 ** col("month")).cast("int"))).alias(
                "lone_months"
            ),
            count_if(is_eligible).cast("int").alias("month_groups"),
            F.sum(when(is_eligible, col("size")).otherwise(0)).alias("n"),
        )
    )
    singleton_months = materialize(
        series_stats.select(*SERIES_KEY, "lone_months").dropna()
    )
    eligible_values = skew_aware_join(
        observations.dropna(subset=["value"]),
        singleton_months,
        SERIES_KEY,
        "left_anti",
        bit_get("lone_months", "month") == 1,
    )

    def rank_with_window(df: DataFrame) -> DataFrame:
        value_window = Window.partitionBy(*hash_prefixed_keys(SERIES_KEY)).orderBy(
            "value"
        )
        min_rank = rank().over(value_window)
        max_rank = count("*").over(value_window)
        return df.withColumns(
            {"ties": max_rank - min_rank + 1, "rank": (min_rank + max_rank) / 2}
        )

    def rank_with_value_counts(df: DataFrame) -> DataFrame:
        counts = materialize(
            df.groupBy(*SERIES_KEY, "value").agg(count("*").alias("ties"))
        )
        return skew_aware_join(
            df,
            with_tied_ranks(counts, SERIES_KEY, "value", "ties", "rank"),
            [*SERIES_KEY, "value"],
        )

    ranked = apply_by_group_size(
        eligible_values,
        SERIES_KEY,
        rank_with_window,
        rank_with_value_counts,
        largest=series_stats.agg(F.max("n")).first()[0],
    )
    per_month = ranked.groupBy(*SERIES_KEY, "month").agg(
        count("*").alias("size"),
        F.sum("rank").alias("ranks"),
        F.max("ties").alias("ties"),
        F.sum(col("ties").cast("double") * col("ties") - 1).alias("tie_term"),
    )
    n = F.sum("size").cast("double")
    rank_sums, sizes = (
        [F.max(when(col("month") == m, col(c))) for m in range(1, 13)]
        for c in ("ranks", "size")
    )
    squared_deviations = (
        F.pow(rank_sum - size * (n + 1) / 2, 2) / size
        for rank_sum, size in zip(rank_sums, sizes)
    )
    ss_between = sum_columns(coalesce(term, lit(0.0)) for term in squared_deviations)
    is_testable = (count("*") >= 3) & (F.max("ties") < n)
    h = when(
        is_testable, 12 * (n - 1) * ss_between / (F.pow(n, 3) - n - F.sum("tie_term"))
    )
    results = materialize(
        series_stats.drop("lone_months")
        .join(per_month.groupBy(*SERIES_KEY).agg(h.alias("h")), SERIES_KEY, "left")
        .withColumn(
            "p_value",
            closed_form_chi_square_p_value("h", col("month_groups") - 1, max_dof=11),
        )
        .withColumn("is_seasonal", is_significant())
    )
    return with_totals(
        results,
        results.agg(avg(col("is_seasonal").cast("double")).alias("seasonal_share")),
    )


def expected_counts(table: DataFrame, key: str, states: Sequence[str]) -> DataFrame:
    """Return observed and expected counts per cell of a contingency table with one count column per state.

    States that never occur are dropped; zero-count cells of the other states are kept.
    """
    row_total = sum_columns(map(col, states))
    margins = table.agg(
        F.sum(row_total).alias("n"),
        *[F.sum(state).alias(f"all_{state}") for state in states],
    )
    cells = [
        struct(
            lit(state).alias("state"),
            col(state).alias("observed"),
            (row_total.cast("double") * col(f"all_{state}") / col("n")).alias(
                "expected"
            ),
        )
        for state in states
    ]
    return (
        with_totals(table, margins)
        .select(key, inline(array(*cells)))
        .filter(col("expected") > 0)
    )


def independence_test(cells: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test with Cramer's V, applying Yates' correction at one degree of freedom."""
    abs_deviation = F.abs(col("observed") - col("expected"))
    per_state = cells.groupBy("state").agg(
        F.sum("observed").alias("n"),
        count("*").alias("groups"),
        F.sum(F.pow(abs_deviation, 2) / col("expected")).alias("plain"),
        F.sum(
            F.pow(greatest(abs_deviation - 0.5, lit(0.0)), 2) / col("expected")
        ).alias("corrected"),
    )
    n_groups = coalesce(F.max("groups"), lit(0))
    n_states = count("*")
    dof = when(n_states > 0, (n_groups - 1) * (n_states - 1)).otherwise(0)
    chi2 = when(dof == 1, F.sum("corrected")).when(dof > 1, F.sum("plain"))
    statistics = per_state.agg(
        coalesce(F.sum("n"), lit(0)).alias("n"),
        n_groups.alias("groups"),
        dof.alias("dof"),
        chi2.alias("chi2"),
        sqrt(try_divide(chi2, F.sum("n") * (least(n_groups, n_states) - 1))).alias(
            "cramers_v"
        ),
    )
    return statistics.select(
        "n",
        "groups",
        "dof",
        "chi2",
        chi_square_p_value("chi2", "dof").alias("p_value"),
        "cramers_v",
        _effect_size_label("cramers_v", medium=0.1, large=0.3),
    ).withColumn("is_significant", is_significant())


def signed_ranks(df: DataFrame, keys: Sequence[str], difference: Column) -> DataFrame:
    """Compute Wilcoxon signed-rank statistics per group.

    ``pairs`` counts all differences and ``n`` the nonzero ones, whose ranks are summed by sign into
    ``w_plus`` and ``w_minus``. ``z_plus`` is the tie-corrected z-score of ``w_plus``.
    """
    counts = df.groupBy(*keys, F.abs(difference).alias("size")).agg(
        count("*").alias("pairs"),
        count_if(difference != 0).alias("ties"),
        count_if(difference > 0).alias("positive"),
        count_if(difference < 0).alias("negative"),
    )
    n = F.sum("ties").cast("double")
    std_error = sqrt(n * (n + 1) * (2 * n + 1) / 24 - _tie_term() / 48)
    return (
        with_tied_ranks(materialize(counts), keys, "size", "ties", "rank")
        .groupBy(*keys)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("ties").alias("n"),
            _rank_sum("positive").alias("w_plus"),
            _rank_sum("negative").alias("w_minus"),
            try_divide(_rank_sum("positive") - n * (n + 1) / 4, std_error).alias(
                "z_plus"
            ),
        )
    )


def signed_rank_test(
    pairs: DataFrame, keys: Sequence[str], a: str, b: str, decimals: int = 6
) -> DataFrame:
    """Run a two-sided Wilcoxon test on ``a - b``, rounded so that floating-point noise does not break ties."""
    return (
        signed_ranks(pairs, keys, F.round(col(a) - col(b), decimals))
        .withColumn("statistic", least("w_plus", "w_minus"))
        .withColumn("z", 0 - F.abs("z_plus"))
        .withColumn("p_value", normal_p_value("z", two_sided=True))
        .drop("z_plus")
    )


def skew_reduction_test(skew_stats: DataFrame) -> DataFrame:
    """Test whether a log transform reduces the skewness of large-valued series (one-sided Wilcoxon); return one row."""
    skew_stats = materialize(skew_stats)
    threshold = skew_stats.agg(large_series_threshold()).first()[0]
    large_series = skew_stats.filter(col("max_actual") > threshold)
    reduction = F.round("improvement", 9)
    summary = large_series.agg(
        lit(threshold).alias("threshold"),
        count("*").alias("n"),
        avg(F.abs("skew_raw")).alias("mean_abs_raw"),
        avg(F.abs("skew_log")).alias("mean_abs_log"),
        avg(reduction).alias("mean_reduction"),
        exact_quantiles(large_series, [], reduction, {"median": 0.5})
        .scalar()
        .alias("median_reduction"),
        count_if(reduction > 0).alias("improved"),
        count_if(reduction < 0).alias("worsened"),
        count_if(reduction == 0).alias("unchanged"),
    )
    rank_stats = signed_ranks(large_series, [], reduction).filter(
        (col("pairs") >= MIN_SKEW_PAIRS) & (col("n") > 0)
    )
    n = col("n").cast("double")
    abs_deviation = F.abs(col("w_plus") - n * (n + 1) / 4)
    return (
        with_totals(summary, rank_stats.select("w_plus", "z_plus"))
        .withColumn("p_value", normal_p_value("z_plus", two_sided=False))
        .withColumn(
            "effect_size",
            try_divide(abs_deviation, sqrt(n * (n + 1) * (2 * n + 1) / 24) * sqrt(n)),
        )
        .select(
            *summary.columns,
            "w_plus",
            "p_value",
            "effect_size",
            _effect_size_label("effect_size", medium=0.5, large=0.8),
        )
    )


def paired_t_test(pairs: DataFrame, keys: Sequence[str], a: str, b: str) -> DataFrame:
    """Run a two-sided paired t-test on ``a - b`` per group, with Cohen's d."""
    difference = col(a) - col(b)
    mean = avg(difference)
    statistics = pairs.groupBy(*keys).agg(
        count("*").alias("pairs"),
        mean.alias("mean_difference"),
        try_divide(mean, stddev(difference, sample=True) / sqrt(count("*"))).alias(
            "t_statistic"
        ),
        coalesce(
            try_divide(mean, sqrt((variance(a) + variance(b)) / 2)), lit(0.0)
        ).alias("cohens_d"),
    )
    p_value = student_p_value("t_statistic", col("pairs") - 1).alias("p_value")
    return statistics.select(
        *keys, "pairs", "mean_difference", "t_statistic", p_value, "cohens_d"
    ).withColumn("is_significant", is_significant())


def two_sample_t_test(
    df: DataFrame, value_col: str, group_col: str, first: str, second: str
) -> DataFrame:
    """Run a pooled-variance t-test between two groups; return one row with their lowercase labels in the column names."""
    a, b = first.lower(), second.lower()
    samples = {
        label.lower(): when(col(group_col) == label, finite_or_null(value_col))
        for label in (first, second)
    }
    summary = df.agg(
        *[count(sample).alias(f"n_{label}") for label, sample in samples.items()],
        *[avg(sample).alias(f"mean_{label}") for label, sample in samples.items()],
        *[
            stddev(sample, sample=True).alias(f"std_{label}")
            for label, sample in samples.items()
        ],
    )
    dof = col(f"n_{a}") + col(f"n_{b}") - 2
    pooled_variance = try_divide(
        sum_columns(
            (col(f"n_{label}") - 1) * F.pow(f"std_{label}", 2) for label in samples
        ),
        dof,
    )
    std_error = sqrt(
        sum_columns(try_divide(pooled_variance, col(f"n_{label}")) for label in samples)
    )
    return (
        summary.withColumn(f"{a}_gain_pct", gain_pct(f"mean_{b}", f"mean_{a}"))
        .withColumn(
            "t_statistic", try_divide(col(f"mean_{a}") - col(f"mean_{b}"), std_error)
        )
        .withColumn("p_value", student_p_value("t_statistic", dof))
        .withColumn("is_significant", is_significant())
    )


def rank_sum_test(
    df: DataFrame, value_col: str, group_col: str, first: str, second: str
) -> DataFrame:
    """Run a two-sided Mann-Whitney U test with tie and continuity corrections; return one row."""
    counts = (
        df.filter(col(group_col).isin(first, second) & is_finite(value_col))
        .groupBy(value_col)
        .agg(
            count("*").alias("ties"),
            count_if(col(group_col) == first).alias("in_first"),
        )
    )
    n_first = coalesce(F.sum("in_first"), lit(0))
    n_second = coalesce(F.sum("ties"), lit(0)) - n_first
    n = F.sum("ties").cast("double")
    n_pairs = n_first.cast("double") * n_second
    u = when(
        least(n_first, n_second) >= 2,
        _rank_sum("in_first") - n_first * ((n_first + 1) / 2),
    )
    std_error = when(
        count("*") > 1, sqrt(n_pairs / 12 * (n + 1 - _tie_term() / (n * (n - 1))))
    )
    z = when(
        u.isNotNull(),
        try_divide(greatest(F.abs(u - n_pairs / 2) - 0.5, lit(0.0)), std_error),
    )
    return (
        with_tied_ranks(counts, [], value_col, "ties", "rank")
        .agg(
            n_first.alias(f"n_{first.lower()}"),
            n_second.alias(f"n_{second.lower()}"),
            u.alias("u_statistic"),
            z.alias("z"),
        )
        .withColumn("p_value", normal_p_value("z", two_sided=True))
    )


def _rank_sum(count_col: str) -> Column:
    return F.sum(col("rank") * col(count_col))


def _tie_term() -> Column:
    return F.sum(F.pow("ties", 3) - col("ties"))


def _effect_size_label(effect_size_col: str, medium: float, large: float) -> Column:
    label = label_by_threshold(
        effect_size_col, {"medium": medium, "large": large}, "small"
    )
    return when(col(effect_size_col).isNotNull(), label).alias("effect")
