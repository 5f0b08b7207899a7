"""Mix sources to target weights using entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among the sampling rates that meet each source's target word count, those with the lowest KL divergence
from one copy per document are ``exp(tilt * size)``, capped at the maximum number of copies.
Each source's tilt is a variable of the convex dual problem, which is solved with Newton's method.
Long documents absorb most of the upsampling or downsampling, while short ones stay close to one copy.

    sizes = document_sizes(docs)
    recipe = build_mix_recipe(sizes, weights)
    mixed_documents(docs, recipe)       # or allocate_copies(sizes, recipe) for the counts only

A null source is treated as a separate source. Documents without words get no copies. Duplicate rows
all count toward their source's size, and each gets the same number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import uniform_draw, row_struct, word_count
from orderloom.operators.running import running_row_number, sum_before, with_running
from orderloom.scratch import iterate, materialize
from orderloom.skew import broadcast_if_small

# Convergence tolerance, relative to the target. Rounding to whole copies corrects the remaining error.
_TOLERANCE = 1e-5


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``source``, word count (``size``) and sampling hash (``lot``)."""
    return materialize(docs.select("doc_id", *_size_columns()), "sizes")


def cycled_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumns({"all": F.lit(0), "is_null": F.isnull("source")})
    )
    ranked = with_running(
        sources, ["all"], ["is_null", "source"], rank=running_row_number()
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def build_mix_recipe(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a recipe, one row per source, for a mix of ``share`` times the total word count.

    ``weights`` has ``source`` and ``weight`` columns; missing sources get weight 0. Each ``target`` is
    capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.
    The sampled word count differs from the target by at most half a document, including its duplicate rows.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    by_size = materialize(
        sizes.groupBy(_source_key(), "size").agg(F.sum("size").alias("words")),
        "lengths",
    )
    sources = by_size.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        F.expr(
            "coalesce(try_divide(sum(double(words) * size), sum(words)), 1) AS usual_size"
        ),
        F.expr("greatest(max(size), 1) AS longest"),
    )
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "source_key", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "max_copies": F.lit(max_copies),
            "seed": F.lit(seed),
        }
    )
    tilts = _solve_tilts(by_size, _with_targets(materialize(sources, "sources"), share))
    return materialize(
        tilts.join(_sampling_cutoffs(sizes, tilts), "source_key", "left"), "recipe"
    )


def allocate_copies(sizes: DataFrame, recipe: DataFrame) -> DataFrame:
    """Return each document's sampling ``rate``, rounded number of ``copies`` and sampled word count (``taken``)."""
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )
    return _with_copies(sizes, recipe).selectExpr(*columns)


def mixed_documents(docs: DataFrame, recipe: DataFrame) -> DataFrame:
    """Return one row per allocated copy of each document. No text is shuffled if the recipe can be broadcast."""
    allocated = _with_copies(docs.select(row_struct(), *_size_columns()), recipe)
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _size_columns() -> list[Column]:
    return [
        F.col("source"),
        word_count("text").cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("lot"),
    ]


def _source_key() -> Column:
    """Build a null-safe join key for ``source``: structs compare equal even when their fields are null."""
    return F.struct("source").alias("source_key")


def _broadcast_sources_if_small(materialized_sources: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialized_sources, "160 + zeroifnull(octet_length(source_key.source))"
    )


def _with_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess from capped sources by weight."""
    budget = share * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    capacity = F.col("max_copies") * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") >= capacity
        sums = F.sum(F.when(is_capped, capacity)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(level * F.col("weight"), capacity.cast("double"))
            )
        level = next_level


def _sampling_rate() -> Column:
    return F.least(
        F.exp(F.col("tilt") * F.col("size")), F.col("max_copies").cast("double")
    )


def _solve_tilts(by_size: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve for the tilts with Newton's method, aggregating the gradient and diagonal Hessian in Spark.

    Each tilt stays within a bracket that contains the solution; steps that would leave it fall back to
    bisection. Sources with a zero target or at full capacity are converged from the start.
    """
    target, tilt, low, high, excess = map(
        F.col, ("target", "tilt", "low", "high", "excess")
    )
    log_ratio = F.log(F.try_divide(target, "source_size"))
    initial_tilt = (
        F.when(target <= 0, math.log(math.ulp(0)) - 1)
        .when(
            target >= F.col("max_copies") * F.col("source_size"),
            F.col("max_copies").cast("double"),
        )
        .otherwise(log_ratio / F.col("usual_size"))
    )
    bounds = log_ratio, log_ratio / F.col("longest")
    fixed_cols = ["source_key", "source_size", "target", "max_copies", "seed"]

    def evaluate(estimates: DataFrame) -> DataFrame:
        # Floating-point sums depend on summation order, so round to single precision to keep reruns deterministic.
        estimates = estimates.withColumn("tilt", tilt.cast("float").cast("double"))
        expected_words = F.col("words") * _sampling_rate()
        slope = F.when(
            _sampling_rate() < F.col("max_copies"), expected_words * F.col("size")
        )
        sums = (F.sum(expected_words) - target).alias("excess"), F.sum(slope).alias(
            "slope"
        )
        return (
            by_size.join(_broadcast_sources_if_small(estimates), "source_key")
            .groupBy(*estimates.columns)
            .agg(*sums)
        )

    def step(state: DataFrame) -> DataFrame:
        state = state.withColumns({"low": F.when(excess < 0, tilt).otherwise(low)})
        state = state.withColumns({"high": F.when(excess > 0, tilt).otherwise(high)})
        newton = tilt - F.try_divide(excess, "slope")
        midpoint = F.signum(low) * F.sqrt(low * high)
        next_tilt = (
            F.when(is_converged, tilt)
            .when((newton > low) & (newton < high), newton)
            .otherwise(midpoint)
        )
        return evaluate(
            state.select(*fixed_cols, next_tilt.alias("tilt"), "low", "high")
        )

    is_converged = F.abs(excess) <= F.greatest(_TOLERANCE * target, F.lit(0.25))
    initial_state = sources.select(
        *fixed_cols,
        initial_tilt.alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    solved = iterate(
        evaluate(initial_state),
        step,
        lambda state: state.filter(~is_converged).isEmpty(),
        "tilts",
    )
    return solved.select(*fixed_cols, "tilt")


def _with_rates(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the sampling ``rate`` and ``turn``, the ranking key for rounding it up (Pareto sampling; Rosén, 1997)."""
    rates = sizes.withColumn("source_key", _source_key()).join(
        _broadcast_sources_if_small(sources), "source_key"
    )
    rates = rates.withColumn(
        "rate", F.when(F.col("size") > 0, _sampling_rate()).otherwise(0.0)
    )
    draw = uniform_draw(0, "seed", "lot")
    fraction = F.col("rate") % 1
    return rates.withColumn(
        "turn", F.try_divide(draw / (1 - draw) * (1 - fraction), fraction)
    )


def _sampling_cutoffs(sizes: DataFrame, tilts: DataFrame) -> DataFrame:
    """Return each source's ``cutoff``: the largest ``turn`` at which rounding up moves it closer to its target."""
    rates = _with_rates(sizes, tilts)
    remaining_budget = rates.groupBy("source_key").agg(
        F.expr("max(target) - sum(floor(rate) * size) AS spare")
    )
    candidates = (
        rates.filter("turn IS NOT NULL")
        .groupBy("source_key", "turn")
        .agg(F.sum("size").alias("words"))
    )
    ranked = with_running(
        candidates, ["source_key"], ["turn"], before=sum_before("words")
    )
    selected = ranked.join(
        _broadcast_sources_if_small(materialize(remaining_budget, "spare")),
        "source_key",
    ).filter("before + words / 2 < spare")
    return selected.groupBy("source_key").agg(F.max("turn").alias("cutoff"))


def _with_copies(sizes: DataFrame, recipe: DataFrame) -> DataFrame:
    return _with_rates(sizes, recipe).withColumn(
        "copies", F.expr("int(floor(rate)) + if(turn <= cutoff, 1, 0)")
    )
