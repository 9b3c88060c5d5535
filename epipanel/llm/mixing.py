"""Resample sources to target word counts using entropy balancing.

Among the sampling rates that meet every source's target, choose those closest in relative entropy
to using each document once. They have the form ``min(exp(tilt * size), max_copies)``, where each
source's tilt minimises the convex dual problem. Newton's method solves for all tilts together, with
one aggregation per iteration. Long documents therefore absorb most of the adjustment, while short
ones stay close to one copy.

Pareto sampling converts the rates to integer copy counts. Each source's documents are stratified by
size, put in a random order that favours large fractional rates, and rounded up in that order until
the stratum reaches its word target. Strata are processed from longest to shortest documents,
carrying the rounding error forward.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    exp,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epipanel.llm.arrays import sizes_to_offsets
from epipanel.llm.tables import read_table
from epipanel.llm.workspace import Workspace
from epipanel.operators.ranking import with_row_numbers
from epipanel.operators.skew import lookup_join

TOTAL_WORD_RATIO = 1.5
MAX_COPIES = 2

Weights = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_STEPS = 100
_STRATA, _TURNS = 32, 4096


def cyclic_weights(cycle: Sequence[float] = (3, 1, 2)) -> Weights:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_idx = ((col("weight") - 1) % len(cycle)).cast("int")
        numbered = with_row_numbers(sources, "weight", ["key"])
        return numbered.withColumn("weight", lit(list(map(float, cycle)))[cycle_idx])

    return assign_weights


def listed_weights(weights: DataFrame) -> Weights:
    """Look up weights in a table of ``source`` and ``weight``. Unlisted sources get weight 0."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: sources.join(source_weights, "key", "left").fillna(
        {"weight": 0}
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts a null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-")).alias("key")


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing until no source exceeds its cap."""
    cap = col("source_size") * max_copies
    weight = greatest("weight", lit(0.0))
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (budget - capped_words) / uncapped_weight


def _sampling_rate(max_copies: int) -> Column:
    # Round so that floating-point summation order in the tilt does not affect the sample.
    return F.round(least(exp(col("tilt") * col("size")), lit(max_copies)), 9)


def _solve_dual(
    workspace: Workspace, size_counts: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Find each source's ``tilt`` by Newton's method, bisecting if a step leaves the bracket."""
    tilt = col("tilt")
    target = col("target")
    excess = col("excess")
    rate = _sampling_rate(max_copies)
    word_count = col("size") * col("count")
    min_tilt = math.log(_TOLERANCE**2)
    max_tilt = math.log(max_copies)
    initial_tilt = when(target >= max_copies * col("source_size"), max_tilt).when(
        target <= 0, min_tilt
    )
    state = sources.select("key", "target", initial_tilt.otherwise(0.0).alias("tilt"))
    state = workspace.store(
        state.withColumns({"low": lit(min_tilt), "high": lit(max_tilt)}), "tilts"
    )
    gradient = F.sum(word_count * rate) - target
    curvature = F.sum(when(rate < max_copies, word_count * rate * col("size")))
    is_converged = F.abs(excess) <= _TOLERANCE * target + 0.5
    low = when(excess < 0, tilt).otherwise(col("low"))
    high = when(excess > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(excess, "curvature")
    next_tilt = when(is_converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_MAX_STEPS):
        grouped = lookup_join(size_counts, state, "key").groupBy(
            "key", "target", "tilt", "low", "high"
        )
        next_state = grouped.agg(
            gradient.alias("excess"), curvature.alias("curvature")
        ).withColumns(
            {"tilt": next_tilt.otherwise((low + high) / 2), "low": low, "high": high}
        )
        previous_state = state
        state = workspace.store(next_state, "tilts")
        workspace.release(previous_state)
        if state.filter(~is_converged).isEmpty():
            return state.select("key", "tilt")
    raise ArithmeticError(f"The rates have not converged in {_MAX_STEPS} steps.")


def _with_rates(
    sized_docs: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``rate``, the size ``stratum`` and the round-up rank ``turn`` (null for integer rates)."""
    docs_with_rates = lookup_join(sized_docs, sources, "key").withColumn(
        "rate", when(col("size") > 0, _sampling_rate(max_copies)).otherwise(0.0)
    )
    fraction, draw = col("rate") % 1, col("draw")
    odds_numerator = draw * (1 - fraction)
    rank = floor(
        odds_numerator / (odds_numerator + fraction * (1 - draw)) * (_TURNS - 1)
    )
    stratum = length(F.bin("size"))
    return docs_with_rates.withColumns(
        {"stratum": stratum, "turn": when(fraction > 0, rank)}
    )


def _compute_rounding_cutoffs(cells: pa.Table) -> pa.Table:
    """For each stratum of one source, compute the rank below which rates are rounded up."""
    cells, cutoffs, deficit = cells.sort_by("turn"), np.zeros(_STRATA, np.int64), 0.0
    strata, ranks, word_counts, expected_words = (
        column.to_numpy() for column in cells.drop("key").columns
    )
    for stratum in np.unique(strata)[::-1]:
        mask = strata == stratum
        deficit = round(deficit + expected_words[mask].sum(), 3)
        cumulative_words = sizes_to_offsets(word_counts[mask])
        cutoff_idx = np.abs(cumulative_words - deficit).argmin()
        cutoffs[stratum], deficit = (
            np.append(ranks[mask], _TURNS)[cutoff_idx],
            deficit - cumulative_words[cutoff_idx],
        )
    return pa.table({"key": cells["key"][:1], "cutoffs": [cutoffs]})


def plan_mix(
    docs: DataFrame,
    weights: Weights = cyclic_weights(),
    total_share: float = TOTAL_WORD_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document are needed for every ``source`` to meet its target.

    A budget of ``total_share`` times the corpus word count is allocated by ``weights``. Each source
    is capped at ``max_copies`` times its size, and any excess is redistributed to the others.

    Returns each input row nested in a ``row`` struct to avoid column name collisions, along with
    its ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``. Null is treated as
    a regular source. A null text or one without words gets zero copies. Sampling depends only on
    ``seed``, ``doc_id`` and ``text``, so reruns are deterministic and duplicate rows are rounded
    as one document.
    """
    workspace = Workspace(docs.sparkSession)
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )
    draw = (shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5) / 2**52
    sized_docs = docs.select(
        struct("*").alias("row"),
        _source_key(),
        word_count.alias("size"),
        draw.alias("draw"),
    )
    doc_stats = workspace.store(sized_docs.drop("row"), "sizes")
    size_counts = workspace.store(
        doc_stats.groupBy("key", "size").count(), "size-counts"
    )
    totals = size_counts.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = workspace.store(weights(workspace.store(totals, "sources")), "weights")
    sources = _with_targets(sources, total_share, max_copies).select(
        "key", "source_size", "target"
    )
    tilts = _solve_dual(workspace, size_counts, sources, max_copies)
    sources = workspace.store(sources.join(tilts, "key"), "tilts")

    fractional_rates = _with_rates(doc_stats, sources, max_copies).filter(
        isnotnull("turn")
    )
    cells = fractional_rates.groupBy("key", "stratum", "turn").agg(
        F.sum("size").alias("words"), F.sum(col("rate") % 1 * col("size")).alias("owed")
    )
    cutoffs = cells.groupBy("key").applyInArrow(
        _compute_rounding_cutoffs, "key string, cutoffs array<bigint>"
    )
    sources = workspace.finish(sources.join(cutoffs, "key", "left"), "mix")
    copies = expr("floor(rate) + if(turn < cutoffs[stratum], 1, 0)")
    return _with_rates(sized_docs, sources, max_copies).select(
        "row",
        "size",
        "source_size",
        "target",
        "rate",
        copies.cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, leaving its columns unchanged."""
    return plan_mix(docs, **options).select(inline(array_repeat("row", "copies")))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with source weights cycling through 3, 1, 2."""
    return plan_mix(read_table(spark, source_dir, "documents")).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )
