"""Skew-aware sorting and joins for data with hot keys.

Many controllers send the factory ID, so one "device" grows with the fleet. These helpers detect hot keys by
counting rows first, and distribute only those groups across tasks. Other groups use the standard plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sensorlens.functions.columns import any_of
from sensorlens.workspace import materialize

ROWS_PER_TASK = 2_000_000
MAX_TASKS = 100_000
HOT_KEY_ROW_THRESHOLD = 250_000
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Groups are hashed into this many buckets, which bounds the rows that skew profiling collects to the driver.
_NUM_HASH_BUCKETS = 2**16
_MAX_PUSHDOWN_KEYS = 32


@dataclass(frozen=True)
class SkewProfile:
    """Group size statistics for a table.

    ``is_large`` is true for all rows of every large group, and for the few small groups that share a hash bucket
    with one. It is None when no group is large. When there are few large groups it also includes range predicates
    on the first key, so that a Parquet scan can skip the row groups and pages of other keys.
    """

    is_large: Column | None
    small_groups: int
    small_rows: int
    large_rows: int
    largest: int


def profile_skew(df: DataFrame, keys: Sequence[str], max_rows: int) -> SkewProfile:
    """Find the groups with more than ``max_rows`` rows, in one pre-aggregated pass."""
    key_hash = F.xxhash64(*keys)
    first_key = F.col(keys[0])
    buckets = (
        df.groupBy(key_hash.alias("fingerprint"), first_key.alias("key"))
        .agg(F.count("*").alias("size"))
        .groupBy(
            F.when(
                F.col("size") > max_rows,
                F.pmod("fingerprint", F.lit(_NUM_HASH_BUCKETS)),
            ).alias("slot")
        )
        .agg(
            F.count("*").alias("groups"),
            F.sum("size").alias("rows"),
            F.max("size").alias("largest"),
            F.struct(F.min("key"), F.max("key")).alias("bounds"),
        )
        .collect()
    )
    small_buckets = [bucket for bucket in buckets if bucket.slot is None]
    large_buckets = [bucket for bucket in buckets if bucket.slot is not None]
    is_large = F.pmod(key_hash, F.lit(_NUM_HASH_BUCKETS)).isin(
        [bucket.slot for bucket in large_buckets]
    )
    key_ranges = {tuple(bucket.bounds) for bucket in large_buckets}
    if len(key_ranges) <= _MAX_PUSHDOWN_KEYS and all(
        isinstance(low, str) for low, _ in key_ranges
    ):
        is_large &= first_key.isNull() | any_of(
            first_key.between(*bounds) for bounds in sorted(key_ranges)
        )
    return SkewProfile(
        is_large=is_large if large_buckets else None,
        small_groups=sum(bucket.groups for bucket in small_buckets),
        small_rows=sum(bucket.rows for bucket in small_buckets),
        large_rows=sum(bucket.rows for bucket in large_buckets),
        largest=max((bucket.largest for bucket in buckets), default=0),
    )


def compute_task_count(
    spark: SparkSession, n_items: int, items_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count for about ``items_per_task`` items each.

    The count is capped to limit shuffle metadata, then rounded up to a multiple of the default parallelism.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(min(n_items / items_per_task, MAX_TASKS) / cores), 1)


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_tasks: int
) -> DataFrame:
    """Range-partition and sort groups of any size across ``num_tasks`` tasks.

    Adds ``part``, the partition ID, which follows the sort order, and ``serial``, which is consecutive within a
    partition. The result is materialized, because range boundaries are sampled and would change on recomputation.
    """
    # Use the source partition ID as a tiebreaker, so that even identical rows can be split across partitions.
    return materialize(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_tasks, *keys, *order, "origin")
        .sortWithinPartitions(*keys, *order)
        .drop("origin")
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_tasks: int
) -> DataFrame:
    """Add a zero-based ``position`` and ``group_size``, like ``row_number`` for groups too large for one task."""
    partitioned_df = range_partition_groups(df, keys, order, num_tasks)
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "part")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select(
            *keys,
            "part",
            (
                F.sum("size").over(group_window.orderBy("part")) - 1 - F.col("last")
            ).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return join_lookup(partitioned_df, offsets_df, [*keys, "part"]).select(
        *df.columns, position, "group_size"
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Scan a table of scalars, structs and numeric arrays, and return its size in bytes."""
    return df.agg(F.sum(_value_size_bytes(F.struct("*"), df.schema))).first()[0] or 0


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        return word_size + word_size * F.coalesce(F.array_size(value), F.lit(0))
    return word_size


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    max_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with one row per key. ``how`` is inner, left, semi or anti.

    The lookup table is materialized, measured, and broadcast if it is small. Otherwise a sort-merge join is used:
    keys with more than ``max_rows`` fact rows are salted, and their lookup rows are replicated for every salt.
    """
    lookup_df = materialize(lookup_df)
    if measure_size_bytes(lookup_df) <= broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    skew_profile = profile_skew(fact_df, keys, max_rows)
    if skew_profile.is_large is None:
        return fact_df.join(lookup_df.hint("merge"), list(keys), how)
    num_salts = F.when(
        skew_profile.is_large, math.ceil(skew_profile.largest / max_rows)
    ).otherwise(1)
    salted_df = fact_df.withColumn("salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )
