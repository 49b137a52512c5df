"""Mix sources to target weights by upsampling and downsampling their documents, using only built-in expressions.

Sizes are summed per source with a partial aggregate, and the plan is joined back with a size-aware lookup join, so
document text is not shuffled, even for the largest source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.columns import (
    WORD_PATTERN,
    stash_columns,
    restore_columns,
    text_or_empty,
)
from sensorlens.llm.staging import stage_checkpoint
from sensorlens.operators.skew import join_lookup, with_row_numbers, compute_task_count

# Either a mapping from source name to weight (missing sources get zero), or a sequence cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

# Null-safe join key that sorts by code point with nulls last.
_SOURCE_KEY = ("unnamed", "source_name")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.5,
    max_rate: float = 2.0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size`` in words, ``weight``, ``target`` and sampling ``rate``.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed until no target exceeds its cap. Null is
    treated as a regular source and sorts last. A source with no words has a target and rate of zero.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_rate) < 0:
        raise ValueError(
            "Need at least one weight, and no negative weight, share or rate"
        )
    sizes = (
        documents.select(*_source_key(), _size())
        .groupBy(*_SOURCE_KEY)
        .agg(F.sum("size").alias("source_size"))
    )
    sources = stage_checkpoint(_assign_weights(stage_checkpoint(sizes), weights))
    size = F.col("source_size")
    weight = F.col("weight")
    target = F.least(
        size * float(max_rate),
        weight * _solve_words_per_weight(sources, total_share, max_rate),
    )
    rate = F.when(size > 0, target / size).otherwise(0.0)
    return sources.select(
        _source_from_key().alias("source"),
        size,
        weight,
        target.alias("target"),
        rate.alias("rate"),
    )


def count_copies(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size``, ``target`` and ``rate``, and its ``n_copies``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional part of the rate.
    The random draw is a hash of the seed, ID and text, so reruns are deterministic and duplicate rows get the same
    count. Null text has size zero. Documents whose source is missing from the plan get no copies.
    """
    source_rates = plan.select(*_source_key(), "source_size", "target", "rate")
    draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 11
    ) / float(2**53)
    rows = join_lookup(
        stash_columns(documents, *_source_key(), _size(), draw.alias("draw")),
        source_rates,
        _SOURCE_KEY,
        "left",
    )
    rate = F.coalesce("rate", F.lit(0.0))
    n_copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return restore_columns(
        rows.withColumn("n_copies", n_copies),
        "size",
        "source_size",
        "target",
        "rate",
        "n_copies",
    )


def mix_sources(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row the number of times given by ``count_copies``, adding a zero-based ``copy`` index."""
    with_counts = count_copies(
        stash_columns(documents, "doc_id", "text", "source"), plan, seed
    )
    copies = F.posexplode(
        F.array_repeat(F.lit(True), F.col("n_copies").cast("int"))
    ).alias("copy", "taken")
    return restore_columns(with_counts.select("*", copies), "copy")


def _size() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )


def _source_key() -> list[Column]:
    source = F.col("source").cast("string")
    return [
        source.isNull().alias("unnamed"),
        F.coalesce(source, F.lit("")).alias("source_name"),
    ]


def _source_from_key() -> Column:
    return F.when(~F.col("unnamed"), F.col("source_name"))


def _assign_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(_source_from_key().eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_row_numbers(
        sizes, [], _SOURCE_KEY, compute_task_count(sizes.sparkSession, sizes.count())
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[(F.col("position") % len(weights)).cast("int")]
    )


def _solve_words_per_weight(
    sources: DataFrame, total_share: float, max_rate: float
) -> float:
    """Solve for the words per unit of weight among uncapped sources. Each iteration collects only four scalars."""
    cap = F.col("source_size") * float(max_rate)
    words_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            (total_share * total_words - (capped_words or 0)) / uncapped_weight,
            words_per_weight,
        )
        prev_n_capped = n_capped
