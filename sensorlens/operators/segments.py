"""Segmentation of time series into rows of bounded size.

A typical series becomes a single segment in one shuffle. A longer one is sorted across the cluster and split into
segments that overlap by the filter radius, so each task's output for its sample range is identical to that of
the unsplit series.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.readings import has_finite_sensors
from sensorlens.functions.time import floor_div
from sensorlens.operators.skew import (
    ROWS_PER_TASK,
    join_lookup,
    with_row_numbers,
    profile_skew,
    compute_task_count,
)
from sensorlens.operators.tensors import (
    BatchIterator,
    PackingSpec,
    TensorRows,
    add,
    extend_schema,
    to_arrow,
)
from sensorlens.schemas import SENSORS
from sensorlens.workspace import materialize

MAX_SEGMENT_SAMPLES = 2**15
SERIES_PER_TASK = 2_000

# Break timestamp ties by sensor values, so that results do not depend on input order.
SAMPLE_ORDER = ("ts", *SENSORS)

_SEGMENT_COLUMNS = ("start", "stop", "lead", "samples")
_SEGMENTS_PER_TASK = ROWS_PER_TASK // MAX_SEGMENT_SAMPLES
_OUTPUT_BATCH_BYTES = 4 * 2**20


class Segment(NamedTuple):
    """The samples ``start:stop`` of a series, as passed to a task.

    ``values`` has shape (sensor, sample). Both it and ``micros`` begin ``lead`` samples before ``start`` and may
    extend past ``stop``. For a split series, ``total`` holds the series-wide aggregate from a first pass.
    """

    n_samples: int
    start: int
    stop: int
    lead: int
    micros: np.ndarray
    values: np.ndarray
    total: np.ndarray | None

    @property
    def own(self) -> slice:
        """The column slice of ``values`` that excludes the overlap with adjacent segments."""
        return slice(self.lead, self.lead + self.stop - self.start)


SegmentAggregator = Callable[[Segment], np.ndarray]


@dataclass(frozen=True)
class SegmentedSeries:
    """A table's time series: unsplit series in ``whole``, and the segments of split series, if any, in ``cut``.

    Both DataFrames have the ``keys``, ``n_samples``, ``start``, ``stop``, ``lead`` and the sorted ``samples``.
    """

    keys: tuple[str, ...]
    whole: DataFrame
    cut: DataFrame | None
    tasks: int

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.cut is None
            else self.whole.unionByName(self.cut, allowMissingColumns=True)
        )

    def sum(self, aggregator: SegmentAggregator, shape: Sequence[int]) -> TensorRows:
        """Return one row per series, whose tensor is the sum of ``aggregator`` over its segments."""

        def compute_tensors(batch: pa.RecordBatch) -> np.ndarray:
            tensors = np.empty((len(batch), *shape))
            for tensor, item in zip(tensors, _iter_segments_or_sums(batch)):
                tensor[...] = (
                    item.reshape(shape)
                    if isinstance(item, np.ndarray)
                    else aggregator(item)
                )
            return tensors

        def pack_batch(batch: pa.RecordBatch) -> pa.Array:
            payloads = (
                _pack_series_or_sum(item, aggregator, 8 * math.prod(shape))
                for item in _iter_segments_or_sums(batch)
            )
            return pa.array(
                [zlib.compress(pickle.dumps(payload, 5), 1) for payload in payloads],
                pa.binary(),
            )

        source_cols = (*_SEGMENT_COLUMNS, "summed")
        series = TensorRows(
            self.whole,
            source_cols,
            compute_tensors,
            self.tasks,
            PackingSpec(source_cols, pack_batch),
        )
        if self.cut is None:
            return series
        split_sums = series.with_rows(self.cut).reduce(
            [*self.keys, "n_samples"],
            lambda tensors: tensors.sum(axis=0),
            add,
            lambda total: [total.reshape(1, -1)],
            "summed array<double>",
        )
        return series.with_rows(
            self.whole.unionByName(split_sums, allowMissingColumns=True)
        )

    def with_total(
        self,
        aggregator: SegmentAggregator,
        shape: Sequence[int],
        kernel: Callable[[Segment, np.ndarray], Any],
    ) -> tuple[SegmentedSeries, Callable[[Segment], Any]]:
        """Wrap ``kernel`` so that it receives the series-wide sum of ``aggregator``, e.g. to compute a mean.

        Only split series need an extra pass; unsplit series are aggregated inline.
        """

        def kernel_with_total(segment: Segment) -> Any:
            return kernel(
                segment,
                (
                    aggregator(segment)
                    if segment.total is None
                    else segment.total.reshape(shape)
                ),
            )

        if self.cut is None:
            return self, kernel_with_total
        split_df = materialize(self.cut)
        split_only = replace(self, whole=self.whole.limit(0), cut=split_df)
        totals = (
            split_only.sum(aggregator, shape)
            .to_frame("total array<double>")
            .drop("n_samples")
        )
        return (
            replace(
                self,
                cut=join_lookup(
                    split_df, totals, self.keys, max_rows=_SEGMENTS_PER_TASK
                ),
            ),
            kernel_with_total,
        )

    def flat_map(
        self, kernel: Callable[[Segment], Sequence[np.ndarray]], added_schema: str
    ) -> DataFrame:
        """Map each segment to zero or more rows with its keys, ``n_samples`` and the columns in ``added_schema``."""
        passthrough_cols = [*self.keys, "n_samples"]
        schema = extend_schema(self.whole, passthrough_cols, added_schema)

        def map_batches(batches: BatchIterator) -> BatchIterator:
            buffer, buffer_bytes = [], 0
            for batch in batches:
                passthrough = batch.select(passthrough_cols)
                for row_index, segment in enumerate(_read(batch)):
                    results = kernel(segment)
                    if not len(results[0]):
                        continue
                    repeated_cols = passthrough.take(
                        np.full(len(results[0]), row_index)
                    ).columns
                    buffer.append(
                        pa.record_batch(
                            [*repeated_cols, *map(to_arrow, results)],
                            names=schema.names,
                        )
                    )
                    buffer_bytes += buffer[-1].get_total_buffer_size()
                    if buffer_bytes >= _OUTPUT_BATCH_BYTES:
                        yield from _split_batch(
                            pa.concat_batches(buffer),
                            buffer_bytes // _OUTPUT_BATCH_BYTES,
                        )
                        buffer, buffer_bytes = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

        return self.rows.mapInArrow(map_batches, schema)


def segment_series(
    readings: DataFrame,
    keys: Sequence[str],
    overlap: int = 0,
    max_samples: int = MAX_SEGMENT_SAMPLES,
    wanted: DataFrame | None = None,
) -> SegmentedSeries:
    """Group readings into sorted series with at most ``max_samples`` samples per row, excluding overlap.

    Readings without four finite sensor values are dropped. The filter runs after the row count, so the count scans
    only the key columns. Values are then scanned once, or twice if there are long series, which are materialized
    before sorting.

    ``wanted`` is a table of any size with one row per key. It filters the series and adds its columns to their keys.
    The join reuses the existing partitioning, so the readings are not shuffled again.

    The partition count is set explicitly from the row count, because the downstream work is CPU-bound and adaptive
    query execution would coalesce the partitions based on their small size in bytes.
    """
    spark = readings.sparkSession
    readings = readings.select(*keys, *SAMPLE_ORDER)
    skew = profile_skew(readings, keys, max_samples)
    readings = readings.filter(has_finite_sensors())
    n_tasks = max(
        compute_task_count(spark, skew.small_rows),
        compute_task_count(spark, skew.small_groups, SERIES_PER_TASK),
    )
    all_keys = tuple(keys if wanted is None else wanted.columns)

    unsplit_df = _build_unsplit_series(
        readings if skew.is_large is None else readings.filter(~skew.is_large),
        keys,
        n_tasks,
    )
    if wanted is not None:
        unsplit_df = unsplit_df.join(wanted.hint("merge"), list(keys)).select(
            *all_keys, "n_samples", *_SEGMENT_COLUMNS
        )
    if skew.is_large is None:
        return SegmentedSeries(all_keys, unsplit_df, None, n_tasks)

    large_df = readings.filter(skew.is_large)
    n_split_tasks = compute_task_count(spark, skew.large_rows)
    if wanted is not None:
        large_df = join_lookup(large_df, wanted.filter(skew.is_large), keys)
    split_df = _split_long_series(
        materialize(large_df), all_keys, overlap, max_samples, n_split_tasks
    )
    return SegmentedSeries(all_keys, unsplit_df, split_df, n_tasks + n_split_tasks)


def _collect_sorted_samples(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partitioned.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*SAMPLE_ORDER))).alias("samples")
    )


def _build_unsplit_series(
    readings: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    length = F.size("samples").cast("long")
    zero = F.lit(0).cast("long")
    return _collect_sorted_samples(
        readings.repartition(n_tasks, *keys), keys
    ).withColumns({"n_samples": length, "start": zero, "stop": length, "lead": zero})


def _split_long_series(
    readings: DataFrame, keys: Sequence[str], overlap: int, length: int, n_tasks: int
) -> DataFrame:
    """Replicate each sample to every segment it can affect, and assign segments to partitions round-robin."""
    first_segment = floor_div(F.greatest(F.col("position") - overlap, F.lit(0)), length)
    last_segment = floor_div(
        F.least(F.col("position") + overlap, F.col("n_samples") - 1), length
    )
    partition_id = F.pmod(F.hash(*keys) + F.col("segment"), F.lit(n_tasks)).cast("int")
    replicated = (
        with_row_numbers(readings, keys, SAMPLE_ORDER, n_tasks)
        .withColumnRenamed("group_size", "n_samples")
        .withColumn("segment", F.explode(F.sequence(first_segment, last_segment)))
        .select(
            *readings.columns,
            "n_samples",
            (F.col("segment") * length).alias("start"),
            partition_id.alias("task"),
        )
        .repartitionById(n_tasks, "task")
    )
    bounds = {
        "stop": F.least(F.col("start") + length, F.col("n_samples")),
        "lead": F.least("start", F.lit(overlap)),
    }
    return (
        _collect_sorted_samples(replicated, [*keys, "n_samples", "start", "task"])
        .drop("task")
        .withColumns(bounds)
    )


def _pack_series_or_sum(
    item: Segment | np.ndarray, aggregator: SegmentAggregator, sum_bytes: int
) -> tuple | np.ndarray:
    """Return an unsplit series' fields or its sum, whichever is smaller in bytes.

    Values are downcast to float32 only if lossless. Timestamps are delta-encoded, as repeated deltas compress well.
    """
    if isinstance(item, np.ndarray):
        return item
    with np.errstate(over="ignore"):
        downcast = item.values.astype(np.float32)
    values = downcast if np.array_equal(downcast, item.values) else item.values
    if values.nbytes + item.micros.nbytes > sum_bytes:
        return aggregator(item)
    return tuple(item._replace(micros=np.diff(item.micros, prepend=0), values=values))


def _iter_segments_or_sums(batch: pa.RecordBatch) -> Iterator[Segment | np.ndarray]:
    """Yield each row's precomputed sum if it has one, or else its segment. Accepts packed or unpacked rows."""
    if "samples" in batch.schema.names:
        for segment, summed in zip(_read(batch), _to_nullable_arrays(batch, "summed")):
            yield segment if summed is None else summed
        return
    for compressed in batch["tensor"]:
        payload = pickle.loads(zlib.decompress(compressed.as_buffer()))
        if isinstance(payload, np.ndarray):
            yield payload
        else:
            segment = Segment(*payload)
            yield segment._replace(
                micros=segment.micros.cumsum(), values=segment.values.astype(np.float64)
            )


def _split_batch(batch: pa.RecordBatch, n_chunks: int) -> BatchIterator:
    """Split a batch into chunks, since one long segment can produce many times the target output batch size."""
    chunk_size = math.ceil(len(batch) / n_chunks)
    return (
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    )


def _to_nullable_arrays(
    batch: pa.RecordBatch, col_name: str
) -> list[np.ndarray | None]:
    if col_name not in batch.schema.names:
        return [None] * len(batch)
    return [
        value.values.to_numpy() if value.is_valid else None for value in batch[col_name]
    ]


def _read(batch: pa.RecordBatch) -> Iterator[Segment]:
    offsets = batch["samples"].offsets.to_pylist()
    timestamps, *sensors = batch["samples"].values.flatten()
    micros, sensors = timestamps.cast(pa.int64()).to_numpy(), [
        sensor.to_numpy() for sensor in sensors
    ]
    metadata_rows = zip(
        *(batch[name].to_pylist() for name in ("n_samples", "start", "stop", "lead"))
    )
    for metadata, begin, end, total in zip(
        metadata_rows, offsets, offsets[1:], _to_nullable_arrays(batch, "total")
    ):
        values = np.array([sensor[begin:end] for sensor in sensors], np.float64)
        yield Segment(*metadata, micros[begin:end], values, total)
