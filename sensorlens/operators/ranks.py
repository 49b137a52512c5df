"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.time import floor_div
from sensorlens.operators.skew import join_lookup

# Each radix selection pass resolves the result's high-order bits down to one of these bit offsets.
_RADIX_SHIFTS = (40, 20, 0)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the value of long column ``value_col`` at rank ``ceil(percent * n / 100)`` per group and ``percent``.

    Uses radix selection, resolving 20 bits per pass from histograms that are partially aggregated before the shuffle.
    For values that fit in 60 bits, no window partition exceeds about a million rows, regardless of group size.
    ``df`` is scanned three times.
    """
    histogram = (
        df.groupBy(*keys, F.shiftright(value_col, _RADIX_SHIFTS[0]).alias("prefix"))
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "rank",
            F.greatest(floor_div(F.col("n") * F.col("percent") + 99, 100), F.lit(1)),
        )
    )
    for prev_shift, shift in zip(_RADIX_SHIFTS, _RADIX_SHIFTS[1:]):
        targets = (
            _find_rank_buckets(histogram, keys)
            .groupBy(*keys, "prefix")
            .agg(F.collect_list(F.struct("percent", "rank")).alias("targets"))
        )
        candidates = df.select(
            *keys, value_col, F.shiftright(value_col, prev_shift).alias("prefix")
        )
        histogram = (
            join_lookup(candidates, targets, [*keys, "prefix"])
            .select(
                *keys,
                F.shiftright(value_col, shift).alias("prefix"),
                F.inline("targets"),
            )
            .groupBy(*keys, "percent", "rank", "prefix")
            .count()
        )
    return _find_rank_buckets(histogram, keys).select(
        *keys, "percent", F.col("prefix").alias(value_col)
    )


def _find_rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, and the rank within that bucket."""
    rank_offset = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy("prefix")
    ) - F.col("count")
    return (
        histogram.withColumn("rank", F.col("rank") - rank_offset)
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*keys, "percent", "rank", "prefix")
    )
