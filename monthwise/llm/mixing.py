"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among sampling rates that meet every source's word target within the per-document copy limit,
``min(cap, exp(tilt * size))`` minimizes the relative entropy to sampling each document once.
Each source has one tilt parameter, found by minimizing the convex dual with Newton's method,
using one aggregation per iteration. Rates are then rounded to integer copy counts.

The computation runs on cells (documents grouped by source and size), so large sources do not
cause skew. Sources are never collected to the driver, and words are counted without shuffling text.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from monthwise.functions.numeric import finite_or_null
from monthwise.llm.frames import (
    MaterializedTable,
    row_key,
    sanitize_text,
    temp_column_name,
)
from monthwise.operators.joins import skew_aware_join
from monthwise.operators.ordering import with_global_row_numbers, with_running_total
from monthwise.session import materialize

Weights = DataFrame | Callable[[DataFrame], DataFrame]

_CELL_KEYS = ["source_key", "size"]
# Relative convergence tolerance between a source's expected and target words; rounding corrects the residual.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a function that assigns ``weights`` round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = with_global_row_numbers(
            sources, [asc_nulls_last("source")], "position"
        )
        weight = get(
            lit([float(w) for w in weights]),
            ((col("position") - 1) % len(weights)).cast("int"),
        )
        return numbered.select("source", weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``budget`` times the corpus word count across sources in proportion to ``weights``.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a function that builds one from a DataFrame
    of sources. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed.
    Sources without a positive weight are excluded. Null is treated as a regular source.

    With ``length_power=1``, documents are weighted equally in the entropy, so the fewest documents are
    dropped or repeated, mainly long ones. With 0, words are weighted equally and each source has one rate.

    Text is split on ASCII whitespace. Null or blank text has size 0 and is sampled once. Ties in size
    are broken by a seeded hash of id and text, so results are deterministic regardless of partitioning;
    rows with the same id and text get the same copy count. Ids may be null. Other columns are ignored.
    Long texts are never truncated, and empty input produces an empty result.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        if self.budget <= 0 or self.max_copies < 1 or self.length_power < 0:
            raise ValueError(
                "The budget must be positive, max_copies at least 1 and length_power not negative."
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target``, ``taken``, ``rate`` and ``copies``."""
        doc_stats = materialize(
            docs.select(col(self.id_col).cast("long").alias("id"), *self._measures())
        )
        copies = _copies()
        return doc_stats.join(self._cells(doc_stats), _CELL_KEYS).select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "rate",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, with each row repeated by its planned copy count and all columns preserved."""
        cells = self._cells(materialize(docs.select(*self._measures())))
        row_col = temp_column_name()
        planned_docs = docs.select(struct("*").alias(row_col), *self._measures()).join(
            cells, _CELL_KEYS, "left"
        )
        return planned_docs.select(inline(array_repeat(row_col, _copies())))

    def _measures(self) -> list[Column]:
        source = col(self.source_col).cast("string")
        return [
            source.alias("source"),
            xxhash64(source).alias("source_key"),
            regexp_count(sanitize_text(self.text_col), lit(r"\S+"))
            .cast("long")
            .alias("size"),
            xxhash64(row_key(self.id_col, self.text_col), lit(self.seed)).alias("draw"),
        ]

    def _rate(self) -> Column:
        capped_rate = least(
            exp(col("tilt") * col("size") ** self.length_power), lit(self.max_copies)
        )
        return (
            when(col("weight") == 0, 0.0)
            .when(col("size") == 0, 1.0)
            .otherwise(capped_rate)
        )

    def _cells(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each cell's base copy count and the inclusive ``last_draw`` cutoff for one extra copy."""
        cells = materialize(
            doc_stats.groupBy("source", *_CELL_KEYS).agg(count("*").alias("documents"))
        )
        cell_tilts = cells.join(
            self._balance(cells, self._targets(cells)), "source_key"
        )
        cell_rates = cell_tilts.select(
            *_CELL_KEYS,
            "documents",
            "source_size",
            "target",
            self._rate().alias("rate"),
        )
        schema = cell_rates.withColumn("total_copies", col("documents")).schema
        max_copies = self.max_copies
        cell_copies = cell_rates.groupBy("source_key").applyInArrow(
            lambda group: _round_source_copies(group, max_copies), schema
        )
        rounded = MaterializedTable(cell_copies).join_side

        extra_copies = (col("total_copies") % col("documents")).alias("extra")
        candidates = doc_stats.join(
            rounded.select(*_CELL_KEYS, extra_copies).filter(col("extra") > 0),
            _CELL_KEYS,
        )
        draws = materialize(
            candidates.groupBy(*_CELL_KEYS, "extra", "draw").agg(
                count("*").alias("rows")
            )
        )
        # Use stochastic rounding for duplicate rows that straddle the cutoff, so the count stays unbiased.
        jitter = col("rows") * pmod(xxhash64("draw"), 1 << 20) / (1 << 20)
        running_counts = with_running_total(
            draws, _CELL_KEYS, ["draw"], "rows", "so_far"
        )
        selected_draws = running_counts.filter(col("so_far") - jitter <= col("extra"))
        cutoffs = selected_draws.groupBy(*_CELL_KEYS).agg(
            F.max("draw").alias("last_draw")
        )
        base_copies = floor(col("total_copies") / col("documents"))
        return MaterializedTable(
            rounded.withColumn("least_copies", base_copies).join(
                cutoffs, _CELL_KEYS, "left"
            )
        ).join_side

    def _targets(self, cells: DataFrame) -> DataFrame:
        """Compute each source's ``target`` and the min, word-weighted mean and max of ``size ** length_power``."""
        words = col("documents") * col("size")
        length_factor = when(col("size") > 0, col("size") ** self.length_power)
        sources = materialize(
            cells.groupBy("source", "source_key").agg(
                F.sum(words).alias("source_size"),
                F.min(length_factor).alias("least_lever"),
                try_divide(F.sum(words * length_factor), F.sum(words)).alias(
                    "mean_lever"
                ),
                F.max(length_factor).alias("greatest_lever"),
            )
        )
        weights_df = (
            self.weights
            if isinstance(self.weights, DataFrame)
            else self.weights(sources.select("source"))
        )
        weight_sum = F.sum(finite_or_null(col("weight").cast("double"))).alias("weight")
        joined = skew_aware_join(
            sources,
            weights_df.groupBy(col("source").cast("string")).agg(weight_sum),
            ["source"],
            "left",
        )
        weighted = materialize(
            joined.withColumn("weight", greatest("weight", lit(0.0)))
        )

        # Water-filling: raise the words per unit of weight until uncapped sources absorb the excess.
        max_words = col("source_size") * float(self.max_copies)
        weight = col("weight")
        level = 0.0
        while True:
            is_capped = level * weight >= max_words
            remaining_budget = F.sum("source_size") * self.budget - F.sum(
                when(is_capped, max_words).otherwise(0)
            )
            next_level = weighted.agg(
                try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level * (1 + 1e-12):
                return weighted.withColumn(
                    "target", least(level * weight, max_words)
                ).drop("source")
            level = next_level

    def _balance(self, cells: DataFrame, targets: DataFrame) -> DataFrame:
        """Solve for each source's ``tilt`` by Newton's method, falling back to bisection if the cap causes overshoot.

        The dual's gradient is a source's expected word count minus its target, and its Hessian is diagonal.
        Steps use the log of the expected word count, which is much closer to linear.
        """
        source_cols = ["source_key", "source_size", "weight", "target"]
        tilt = col("tilt")
        target = col("target")
        words = col("documents") * col("size") * self._rate()
        expected = col("expected")
        curvature = when(
            self._rate() < self.max_copies, words * col("size") ** self.length_power
        )
        exceeds_tolerance = F.abs(expected - target) > _TOLERANCE * target
        low = when(expected < target, tilt).otherwise(col("low"))
        high = when(expected > target, tilt).otherwise(col("high"))
        newton_tilt = tilt - log(try_divide(expected, target)) * try_divide(
            expected, "curvature"
        )
        next_tilt = when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise(signum(tilt) * sqrt(low * high))
        updates = {
            "tilt": when(exceeds_tolerance, next_tilt).otherwise(tilt),
            "low": low,
            "high": high,
            "is_off": exceeds_tolerance,
        }

        state = MaterializedTable(targets.select(*source_cols, *self._first_tilts()))
        for _ in range(_MAX_ITERATIONS):
            grouped = cells.join(state.join_side, "source_key").groupBy(
                *source_cols, "tilt", "low", "high"
            )
            derivatives = grouped.agg(
                F.sum(words).alias("expected"), F.sum(curvature).alias("curvature")
            )
            state = MaterializedTable(derivatives.withColumns(updates), col("is_off"))
            if not state.flagged:
                return state.join_side
        raise RuntimeError(
            f"Entropy balancing did not settle in {_MAX_ITERATIONS} iterations."
        )

    def _first_tilts(self) -> list[Column]:
        """Return the initial tilt and bounds from the longest and shortest documents. Capped sources start at a bound."""
        log_ratio = log(try_divide("target", "source_size"))
        length_factors = map(col, ("greatest_lever", "mean_lever", "least_lever"))
        long_doc_tilt, mean_doc_tilt, short_doc_tilt = (
            coalesce(log_ratio / factor, lit(0.0)) for factor in length_factors
        )
        initial_tilt = when(
            col("target") >= col("source_size") * self.max_copies, short_doc_tilt
        ).otherwise(mean_doc_tilt)
        return [
            initial_tilt.alias("tilt"),
            least(long_doc_tilt, short_doc_tilt).alias("low"),
            greatest(long_doc_tilt, short_doc_tilt).alias("high"),
        ]


SOURCE_MIX = SourceMix(round_robin_weights([1, 2, 3]))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights 1, 2 and 3 assigned round-robin."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return SOURCE_MIX.plan(documents)


def _copies() -> Column:
    return (
        col("least_copies") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    ).cast("int")


def _round_source_copies(cells: pa.Table, max_copies: int) -> pa.Table:
    """Add an integer ``total_copies`` column to one source's cells (one cell per distinct size).

    Cells are processed in descending size order, each rounding its rate up or down to offset the
    accumulated word count error. A cell deviates further only if rounding all shorter documents
    could not absorb the remaining error, for example after one very large document.
    The final error rarely exceeds the size of one short document.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    copies = counts * np.array(
        [
            np.floor(rates + 1e-9),
            rates,
            np.ceil(rates - 1e-9),
            np.full_like(rates, max_copies),
        ]
    )
    words = copies * sizes
    suffix_sums = words.sum(axis=1, keepdims=True) - words.cumsum(axis=1)
    remaining_words, totals = cells["target"][0].as_py(), []
    for size, (floor_copies, _, ceil_copies, limit), suffix_words in zip(
        sizes.tolist(), copies.T.tolist(), suffix_sums.T.tolist()
    ):
        upper_bound, ideal, lower_bound, _ = (
            (remaining_words - word_count) / max(size, 1) for word_count in suffix_words
        )
        for low, high in (
            (floor_copies, ceil_copies),
            (lower_bound, upper_bound),
            (0, limit) if size else (floor_copies, ceil_copies),
        ):
            ideal = min(max(ideal, low), high)
        candidates = [
            (
                max(
                    total * size - remaining_words,
                    remaining_words - total * size - suffix_words[-1],
                    0,
                ),
                abs(total - ideal),
                total,
            )
            for total in (math.floor(ideal), math.ceil(ideal))
        ]
        totals.append(min(candidates)[-1])
        remaining_words -= totals[-1] * size
    return cells.append_column("total_copies", pa.array(totals, pa.int64()))
