"""Resample sources to match target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet every source's target token count, the mix uses those closest in
KL divergence to sampling each document once. They have the form `exp(tilt * size)`, capped at the
maximum number of copies, with one tilt per source: the dual variable of its token constraint.
Every step is an aggregation, so neither documents nor sources are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null
from quayside.llm.columns import temp_column_name, word_count
from quayside.operators.joins import lookup
from quayside.operators.running import add_exclusive_running_totals
from quayside.sources.scratch import IterationCheckpoint, materialize

# Relative tolerances on a target: for the rates, and for the rounded copies if sizes allow.
_RATE_TOLERANCE = 1e-4
_ROUNDING_TOLERANCE = 5e-3


def compute_source_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a `target` token count to each source, based on its `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Each source is capped at
    `max_copies` times its own size, and any excess is redistributed to the others by weight.
    """
    capacity = F.col("source_size").cast("double") * max_copies
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= capacity
        total_size, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            zero_if_null(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (total_share * total_size - capped_tokens) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, capacity)
            )
        scale = next_scale


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    """Return a document's expected copies. The tilt is infinite for capped or excluded sources."""
    exponent = tilt * size
    capped = F.when(exponent >= math.log(max_copies), max_copies).otherwise(
        F.exp(exponent)
    )
    return F.when(size > 0, capped).otherwise(0.0)


def _join_on_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return lookup(df, sources_df, ["source"], nulls_match=True)


def solve_tilts(
    size_counts_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's `tilt` to `targets_df`, given its count of `documents` per `size`.

    The dual's Hessian is diagonal, so one aggregation performs a Newton step for all sources. A
    step outside the bracketing interval falls back to bisection. The output column `gap` is the
    source's token shortfall if all its rates were rounded down.
    """
    size = F.col("size").cast("double")
    tilt = F.col("tilt")
    target = F.col("target")
    is_capped = target >= max_copies * F.col("source_size")
    # Sizes are at least 1, so no document's rate is closer to 1 than exp(tilt).
    tilt_bound = 2 * F.log(F.try_divide(target, "source_size"))
    initial_columns = {
        "tilt": F.when(target <= 0, -math.inf).when(is_capped, math.inf).otherwise(0.0),
        "low": F.least(tilt_bound, F.lit(0.0)),
        "high": F.greatest(tilt_bound, F.lit(0.0)),
    }
    rate = _sampling_rate(tilt, size, max_copies)
    residual = F.col("tokens") - target
    tokens = F.col("documents") * size * rate
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(residual, "curvature")
    converged = F.abs(residual) <= F.greatest(_RATE_TOLERANCE * target, F.lit(0.01))
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    updates = {
        "tilt": F.when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    state_df = targets_df.withColumns(initial_columns)
    checkpoint = IterationCheckpoint("tilts")
    while True:
        totals_df = (
            _join_on_source(size_counts_df, state_df)
            .groupBy(*targets_df.columns, *initial_columns)
            .agg(
                F.sum(tokens).alias("tokens"),
                (target - F.sum(F.col("documents") * size * F.floor(rate))).alias(
                    "gap"
                ),
                F.sum(F.when(rate < max_copies, tokens * size)).alias("curvature"),
            )
        )
        updated_df = totals_df.withColumns({**updates, "solved": converged}).drop(
            "tokens", "curvature"
        )
        state_df = checkpoint.advance(updated_df)
        if not state_df.where(~F.col("solved")).count():
            # Round to single precision to mask differences caused by summation order.
            rounded_tilt = tilt.cast("float").cast("double").alias("tilt")
            return state_df.select(*targets_df.columns, rounded_tilt, "gap")


def _pareto_priority(rate: Column, draw: Column) -> Column:
    """Return the Pareto sampling priority (lowest rounds up first), or null for an integer rate."""
    fraction = rate - F.floor(rate)
    return F.when(
        fraction > 0, F.log(draw / (1 - draw)) - F.log(fraction / (1 - fraction))
    )


def _num_copies(plan: Column, size: Column, draw: Column, max_copies: int) -> Column:
    """Round a rate in the direction of the last matching cutoff in `cuts`, or down by default."""
    rate = _sampling_rate(plan["tilt"], size, max_copies)
    priority = _pareto_priority(rate, draw)

    def apply_cutoff(direction: Column, cutoff: Column) -> Column:
        matches = (size <= cutoff["size"]) & (
            cutoff["direction"] * priority <= cutoff["turn"]
        )
        return F.when(matches, cutoff["direction"]).otherwise(direction)

    rounds_up = F.aggregate(plan["cuts"], F.lit(-1.0), apply_cutoff) > 0
    return F.when(rounds_up, F.ceil(rate)).otherwise(F.floor(rate)).cast("int")


def _plan_rounding(
    sizes_df: DataFrame, tilts_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add the rounding cutoffs (`cuts`) that bring each source close to its target.

    The first pass rounds rates up in priority order until a document crosses the target, stopping
    on the side from which short documents can still close the gap. This is enough for large
    sources. While a small source is off target, further passes flip the rounding of documents that
    fit its gap.
    """
    size = F.col("size")
    draw = F.col("draw")
    gap = F.col("gap")
    sampled_tokens = size * _num_copies(
        F.struct("tilt", "cuts"), size, draw, max_copies
    )
    rate = _sampling_rate(F.col("tilt"), size, max_copies)
    direction = F.signum(gap)
    priority = (direction * _pareto_priority(rate, draw)).alias("turn")
    # Priorities have a density of at most 1/4, which bounds the size and number of these buckets.
    bucket = F.floor(F.col("turn") * F.sqrt("source_documents"))
    cutoff_fields = {"direction": direction, "size": "largest", "turn": "turn"}
    cutoff = F.struct(
        *(F.max(column).alias(name) for name, column in cutoff_fields.items())
    )
    is_off_target = F.abs(gap) > _ROUNDING_TOLERANCE * F.col("target")
    updates = {
        "cuts": F.array_append("cuts", F.col("cut")),
        "gap": gap - direction * zero_if_null(F.col("moved")),
    }

    empty_cutoffs = F.array().cast(
        "array<struct<direction:double,size:long,turn:double>>"
    )
    plans_df = tilts_df.withColumn("cuts", empty_cutoffs)
    checkpoint = IterationCheckpoint("cuts")
    # Flip a document's rounding if `is_eligible` and `fit_fraction` of it fits the remaining gap.
    is_eligible = F.lit(True)
    fit_fraction = (F.col("tilt") >= 0).cast("double")
    needs_another_pass = is_off_target
    while True:
        candidates_df = (
            _join_on_source(sizes_df, plans_df)
            .where(is_eligible & (direction * (size * rate - sampled_tokens) > 0))
            .groupBy("source", "gap", "tilt", "source_documents", priority)
            .agg(F.sum("size").alias("size"), F.max("size").alias("largest"))
        )
        cumulative_df = add_exclusive_running_totals(
            candidates_df, ["source"], "turn", bucket, {"before": "size"}
        )
        flipped_df = cumulative_df.where(
            F.col("before") + fit_fraction * size <= F.abs(gap)
        )
        cutoffs_df = flipped_df.groupBy("source").agg(
            cutoff.alias("cut"), F.sum("size").alias("moved")
        )
        updated_df = checkpoint.advance(
            _join_on_source(plans_df, cutoffs_df).withColumns(updates)
        )
        plans_df = updated_df.drop("cut", "moved")
        if not updated_df.where(needs_another_pass).count():
            return plans_df
        is_eligible = is_off_target & (size < 1.5 * F.abs(gap))
        fit_fraction = F.lit(0.5)
        needs_another_pass = is_off_target & (F.col("moved") > 0)


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, given a `weight` for each `source`.

    The mix is `total_share` times the corpus size, subject to `max_copies` per document. `size` is
    an integer token count and defaults to the word count of `text`. Adds the columns `size`, the
    source's `source_size` and `target`, the tilted `rate`, `copies` (the rate rounded up or down),
    and `taken` (the tokens in those copies). Tilting affects long documents more than short ones.

    A null source is treated as its own source. Sources without a positive weight are not sampled,
    and multiple weights for a source are summed. A null or negative size is treated as 0, and the
    document is not sampled. Rounding depends only on `seed`, ids and texts, so it is deterministic,
    and duplicate rows, with or without an id, all count and get the same number of copies. Empty
    input gives an empty result.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and total_share must not be negative"
        )
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sizes_df = materialize(
        docs_df.select("source", size.alias("size"), draw.alias("draw")), "sizes"
    )
    size_counts_df = sizes_df.groupBy("source", "size").agg(
        F.count("*").alias("documents")
    )
    size_counts_df = materialize(size_counts_df, "cells")
    totals_df = size_counts_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"),
        F.sum("documents").alias("source_documents"),
    )
    weight = F.col("weight").cast("double")
    valid_weights_df = weights_df.where((weight > 0) & (weight < math.inf))
    weighted_df = _join_on_source(
        totals_df, valid_weights_df.groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    sources_df = materialize(weighted_df.fillna({"weight": 0.0}), "sources")
    tilts_df = solve_tilts(
        size_counts_df,
        compute_source_targets(sources_df, total_share, max_copies),
        max_copies,
    )
    plans_df = _plan_rounding(sizes_df, tilts_df, max_copies)

    sized_docs_df = docs_df.withColumn("size", size)
    plan_column = temp_column_name(sized_docs_df)
    plan, doc_size = F.col(plan_column), F.col("size")
    copies = _num_copies(plan, doc_size, draw, max_copies)
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": _sampling_rate(plan["tilt"], doc_size, max_copies),
        "copies": copies,
    }
    plan_structs_df = plans_df.select(
        F.struct("source", "source_size", "target", "tilt", "cuts").alias(plan_column)
    )
    planned_df = sized_docs_df.join(
        plan_structs_df, F.col("source").eqNullSafe(plan["source"]), "left"
    )
    return (
        planned_df.withColumns(output_columns)
        .withColumn("taken", F.col("copies") * doc_size)
        .drop(plan_column)
    )


def expand_copies(planned_df: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mix` `copies` times, numbering the copies from 1 in `copy`."""
    sampled_df = planned_df.where(F.col("copies") > 0)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
