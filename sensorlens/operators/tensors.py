"""DataFrames in which each row represents a tensor, such as a scalogram or an image."""

from __future__ import annotations

import gc
import math
import pickle
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlens.workspace import materialize

ROWS_PER_CALL = 48

# Fan-in of the tree aggregation, and the maximum number of groups a task aggregates in memory at once.
FAN_IN = 16
_MAX_OPEN_GROUPS = 128

FETCH_BYTES = 4 * 2**20
_VALUES_PER_CHUNK = 2**16

Combiner = Callable[[Any, Any], Any]
BatchIterator = Iterator[pa.RecordBatch]
KeyedSummaries = Iterator[tuple[tuple, Any]]
ArrayChunk = np.ndarray | tuple[np.ndarray, np.ndarray]


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length lists."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert an array to Arrow, flattening all axes but the first into lists. The inverse of ``to_numpy``."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, values.ravel())


def extend_schema(df: DataFrame, columns: Sequence[str], added_ddl: str) -> StructType:
    """Return a nullable schema with the given columns of ``df``, followed by those declared in ``added_ddl``."""
    input_schema = df.schema
    return StructType(
        [*(input_schema[name] for name in columns), *StructType.fromDDL(added_ddl)]
    ).toNullable()


def cache_per_task(factory: Callable[[], Any]) -> Callable[[], Any]:
    """Return a getter that lazily calls ``factory`` and caches the result, so it runs once per task."""
    cache = []

    def get() -> Any:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get


def add(left: Any, right: Any) -> Any:
    """Recursively add two identically nested structures of numbers and arrays."""
    if isinstance(left, dict):
        return {name: add(value, right[name]) for name, value in left.items()}
    if isinstance(left, (tuple, list)):
        return tuple(map(add, left, right))
    return left + right


def to_record_batch_rdd(df: DataFrame) -> RDD:
    """Return an RDD of Arrow batches of at most ``ROWS_PER_CALL`` rows, planned once and reusable across jobs."""
    schema = to_arrow_schema(df.schema)
    is_binary = [pa.types.is_binary(field.type) for field in schema]

    def batch_rows(rows: Iterator[Row]) -> BatchIterator:
        while chunk := list(islice(rows, ROWS_PER_CALL)):
            columns = zip(is_binary, zip(*chunk))
            yield pa.record_batch(
                [
                    list(map(b64decode, column) if binary else column)
                    for binary, column in columns
                ],
                schema=schema,
            )

    # Base64-encode binary columns: strings transfer to Python several times faster than bytes.
    encoded_columns = (
        F.base64(name).alias(name) if binary else name
        for binary, name in zip(is_binary, schema.names)
    )
    return df.select(*encoded_columns).rdd.mapPartitions(batch_rows)


@dataclass(frozen=True)
class FactoredMatrix:
    """The matrix ``left.T @ right``, stored as its factors and evaluated only when added to another matrix."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def if_smaller(
        cls, left: np.ndarray, right: np.ndarray
    ) -> FactoredMatrix | np.ndarray:
        product = cls(left, right)
        return (
            product
            if left.size + right.size < math.prod(product.shape)
            else np.asarray(product)
        )

    @property
    def shape(self) -> tuple[int, int]:
        return self.left.shape[1], self.right.shape[1]

    @property
    def dtype(self) -> np.dtype:
        return np.result_type(self.left, self.right)

    def __array__(
        self, dtype: type | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.asarray(self.left.T @ self.right, dtype)

    def __add__(self, other: FactoredMatrix | np.ndarray) -> np.ndarray:
        return np.add(self, other)


class PackingSpec(NamedTuple):
    """Specifies how to pack the tensors' source ``columns`` into a single compact binary column, ``tensor``."""

    columns: tuple[str, ...]
    pack: Callable[[pa.RecordBatch], pa.Array]


@dataclass(frozen=True)
class TensorRows:
    """A DataFrame paired with the function that computes each row's tensor from its ``sources`` columns.

    A scalogram has 16,384 elements, and transferring them between Python and the JVM costs as much as computing
    them. Steps chained with ``then`` therefore run in a single ``mapInArrow``, in small batches, and only the
    output of ``to_frame`` or an aggregation leaves the task. ``tasks`` is the number of partitions. If
    ``packing`` is set, ``compute`` also accepts packed rows.
    """

    rows: DataFrame
    sources: tuple[str, ...]
    compute: Callable[[pa.RecordBatch], Any]
    tasks: int
    packing: PackingSpec | None = None

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        shape: Sequence[int],
        keep: bool = False,
    ) -> TensorRows:
        """Build tensors by concatenating the array ``columns`` of each row and reshaping them to ``shape``."""

        def compute(batch: pa.RecordBatch) -> np.ndarray:
            arrays = [to_numpy(batch[name]) for name in columns]
            return (arrays[0] if len(arrays) == 1 else np.hstack(arrays)).reshape(
                len(batch), *shape
            )

        return cls(
            df, () if keep else tuple(columns), compute, df.rdd.getNumPartitions()
        )

    @classmethod
    def from_packed(
        cls, df: DataFrame, shape: Sequence[int], dtype: type, num_partitions: int
    ) -> TensorRows:
        """Build tensors from the raw bytes in the ``tensor`` column, as written by ``precomputed``."""

        def compute(batch: pa.RecordBatch) -> np.ndarray:
            return np.stack(
                [
                    np.frombuffer(raw.as_buffer(), dtype).reshape(shape)
                    for raw in batch["tensor"]
                ]
            )

        return cls(df, ("tensor",), compute, num_partitions)

    @property
    def columns(self) -> list[str]:
        """The non-source columns, which are passed through to results."""
        return [name for name in self.rows.columns if name not in self.sources]

    def with_rows(self, df: DataFrame, *extra_sources: str) -> TensorRows:
        """Return a copy backed by a filtered or joined DataFrame. Tensors are computed only for the remaining rows."""
        return replace(self, rows=df, sources=(*self.sources, *extra_sources))

    def then(self, step: Callable[..., Any], *columns: str) -> TensorRows:
        """Apply ``step`` to each batch of tensors, passing the named columns as additional arguments."""
        compute = self.compute
        return replace(
            self,
            compute=lambda batch: step(
                compute(batch), *(to_numpy(batch[name]) for name in columns)
            ),
        )

    def to_frame(self, added_ddl: str) -> DataFrame:
        """Return a DataFrame with the last step's array, or tuple of arrays, as the columns in ``added_ddl``."""
        compute = self.compute
        passthrough_columns = self.columns
        schema = extend_schema(self.rows, passthrough_columns, added_ddl)

        def compute_partition(batches: BatchIterator) -> BatchIterator:
            for batch in _slice_batches(batches):
                results = compute(batch)
                result_columns = map(
                    to_arrow, results if isinstance(results, tuple) else (results,)
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_columns).columns, *result_columns],
                    names=schema.names,
                )

        return self.rows.mapInArrow(compute_partition, schema)

    def stored(self, shape: Sequence[int], dtype: type = np.float64) -> TensorRows:
        """Materialize the rows for iterative algorithms, so the input is read and shuffled only once.

        A typical series is about 30 times smaller than its scalograms. If ``packing`` is set, the packed series
        is therefore stored instead, and the tensors are recomputed on each pass.
        """
        if self.packing is None:
            return self.precomputed(shape, dtype)
        packed = replace(
            self, sources=(*self.packing.columns, "tensor"), compute=self.packing.pack
        )
        materialized = self.with_rows(
            materialize(packed.to_frame("tensor binary")), "tensor"
        )
        return materialized.then(
            lambda tensors: np.asarray(tensors, dtype).reshape(len(tensors), *shape)
        )

    def precomputed(self, shape: Sequence[int], dtype: type = np.float64) -> TensorRows:
        """Compute the tensors once and materialize them in full, trading disk space for compute time."""
        packed = self.as_bytes(shape, dtype)
        return packed.with_rows(materialize(packed.rows))

    def as_bytes(self, shape: Sequence[int], dtype: type) -> TensorRows:
        """Replace the source columns with a binary column holding each computed tensor's raw bytes."""
        packed = self.then(
            lambda tensors: pa.array(
                [tensor.tobytes() for tensor in np.asarray(tensors, dtype)]
            )
        )
        return TensorRows.from_packed(
            packed.to_frame("tensor binary"), shape, dtype, self.tasks
        )

    def reduce(
        self,
        keys: Sequence[str],
        summarize: Callable[[np.ndarray], Any],
        combine: Combiner,
        finalize: Callable[[Any], Sequence[np.ndarray]],
        added_ddl: str,
    ) -> DataFrame:
        """Aggregate the tensors by ``keys``, supporting groups of any size.

        Each task pre-aggregates its rows with ``summarize`` and ``combine``, and the partial summaries are merged
        by tree aggregation. ``finalize`` converts a group's summary to the columns declared in ``added_ddl`` and
        may produce any number of rows.
        """
        compute = self.compute
        schema = extend_schema(self.rows, keys, added_ddl)

        def summarize_partition(batches: BatchIterator) -> KeyedSummaries:
            for batch in _slice_batches(batches):
                tensors, indices_by_key = compute(batch), {}
                for index, key in enumerate(_iter_keys(batch, keys)):
                    indices_by_key.setdefault(key, []).append(index)
                for key, indices in indices_by_key.items():
                    yield key, summarize(
                        tensors if len(indices_by_key) == 1 else tensors[indices]
                    )

        def finalize_partition(batches: BatchIterator) -> BatchIterator:
            for key, summary in _combine_by_key(
                _deserialize_summaries(batches, keys), combine
            ):
                columns = [to_arrow(values) for values in finalize(summary)]
                key_columns = [pa.repeat(value, len(columns[0])) for value in key]
                yield pa.record_batch([*key_columns, *columns], names=schema.names)

        partials_df = self._partials(
            extend_schema(self.rows, keys, "summary binary"),
            summarize_partition,
            combine,
        )
        shuffled_df = (
            partials_df.repartition(*keys).sortWithinPartitions(*keys)
            if keys
            else partials_df.repartition(1)
        )
        return shuffled_df.mapInArrow(finalize_partition, schema)

    def total(self, combine: Combiner = add) -> Any:
        """Merge the last step's small, fixed-size summaries into one value, or return None if there are no rows."""
        compute = self.compute

        def summarize_partition(batches: BatchIterator) -> KeyedSummaries:
            return (((), compute(batch)) for batch in _slice_batches(batches))

        partials = self._partials(
            StructType.fromDDL("summary binary"), summarize_partition, combine
        ).toArrow()
        return dict(
            _combine_by_key(_deserialize_summaries(partials.to_batches(), ()), combine)
        ).get(())

    def sum_arrays(
        self, n_bytes: int, batch_rdd: RDD | None = None
    ) -> dict[str, np.ndarray]:
        """Sum the last step's named arrays, about ``n_bytes`` in total size, and return them flattened.

        Unless the per-task sums are tiny, they are tree-aggregated chunk by chunk on the executors, so the driver
        collects only one total. That aggregation uses double precision, so single-precision results do not depend
        on summation order. Training calls this once per step, so it runs as an RDD job to avoid query planning and
        several array copies each time. An array may be a ``FactoredMatrix``. Pass the result of
        ``to_record_batch_rdd`` for these rows as ``batch_rdd`` if it is already available.
        """
        compute = self.compute

        def sum_partition(partition_id: int, batches: BatchIterator) -> KeyedSummaries:
            _gc_freeze_loaded_modules()
            for _, arrays in _combine_by_key(
                (((), compute(batch)) for batch in batches), add
            ):
                for name, array in arrays.items():
                    chunk_rows = max(_VALUES_PER_CHUNK // math.prod(array.shape[1:]), 1)
                    for chunk_id, start in enumerate(
                        range(0, array.shape[0], chunk_rows)
                    ):
                        yield (
                            partition_id,
                            name,
                            chunk_id,
                            array.dtype.char,
                        ), _slice_chunk(array, slice(start, start + chunk_rows))

        sums = (batch_rdd or to_record_batch_rdd(self.rows)).mapPartitionsWithIndex(
            sum_partition
        )
        num_branches = self.tasks
        while num_branches > FAN_IN or (
            num_branches > 1 and num_branches * n_bytes > FETCH_BYTES
        ):
            sums = sums.map(_rekey_to_parent).reduceByKey(
                _add_chunks, num_branches, _round_robin_partitioner
            )
            num_branches = math.ceil(num_branches / FAN_IN)
        chunks_by_name = {}
        for (_, name, chunk_id, _), chunk in sums.map(_restore_dtype).collect():
            chunks = chunks_by_name.setdefault(name, {})
            chunks[chunk_id] = (
                _add_chunks(chunks[chunk_id], chunk) if chunk_id in chunks else chunk
            )
        sums.cleanShuffleDependencies()
        return {
            name: np.concatenate([chunks[chunk_id] for chunk_id in sorted(chunks)])
            for name, chunks in chunks_by_name.items()
        }

    def _partials(
        self,
        schema: StructType,
        summarize_partition: Callable[[BatchIterator], KeyedSummaries],
        combine: Combiner,
    ) -> DataFrame:
        """Return at most ``FAN_IN`` partial aggregates per key: the keys in ``schema`` and a pickled ``summary``."""
        keys = schema.names[:-1]
        partials_df = self.rows.mapInArrow(
            lambda batches: _serialize_summaries(
                _combine_by_key(summarize_partition(batches), combine), keys
            ),
            schema,
        )
        num_branches = self.tasks
        while num_branches > FAN_IN:
            num_branches = math.ceil(num_branches / FAN_IN)
            branched_df = partials_df.withColumn(
                "branch", F.spark_partition_id() % num_branches
            )
            num_partitions = math.ceil(self.tasks / FAN_IN) if keys else num_branches
            partials_df = _merge_partials(
                branched_df.repartition(num_partitions, *keys, "branch"),
                schema,
                combine,
            )
        return partials_df


def _gc_freeze_loaded_modules() -> None:
    """Freeze existing objects so the garbage collection a worker runs after every task skips imported modules."""
    if not gc.get_freeze_count():
        gc.freeze()


def _slice_chunk(array: FactoredMatrix | np.ndarray, row_slice: slice) -> ArrayChunk:
    """Slice an array by row. Factors are returned as a tuple because this package's classes are pickled by value."""
    return (
        (array.left[:, row_slice].copy(), array.right)
        if isinstance(array, FactoredMatrix)
        else array[row_slice]
    )


def _to_dense(chunk: ArrayChunk) -> np.ndarray:
    return chunk[0].T @ chunk[1] if isinstance(chunk, tuple) else chunk


def _add_chunks(left: ArrayChunk, right: ArrayChunk) -> np.ndarray:
    return np.add(_to_dense(left), _to_dense(right), dtype=np.float64)


def _round_robin_partitioner(key: tuple) -> int:
    """Distribute an array's chunks evenly across partitions, which hash partitioning does not guarantee."""
    branch, _, chunk_id, _ = key
    return branch * FAN_IN + chunk_id


def _rekey_to_parent(entry: tuple[tuple, ArrayChunk]) -> tuple[tuple, ArrayChunk]:
    (branch, *chunk_key), chunk = entry
    return (branch // FAN_IN, *chunk_key), chunk


def _restore_dtype(entry: tuple[tuple, ArrayChunk]) -> tuple[tuple, np.ndarray]:
    key, chunk = entry
    return key, _to_dense(chunk).astype(key[-1], copy=False).ravel()


def _merge_partials(
    partials_df: DataFrame, schema: StructType, combine: Combiner
) -> DataFrame:
    """Merge partial aggregates into one summary per key within each partition."""
    keys = schema.names[:-1]
    sorted_df = partials_df.sortWithinPartitions(*keys) if keys else partials_df
    return sorted_df.mapInArrow(
        lambda batches: _serialize_summaries(
            _combine_by_key(_deserialize_summaries(batches, keys), combine), keys
        ),
        schema,
    )


def _slice_batches(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CALL):
            yield batch.slice(start, ROWS_PER_CALL)


def _serialize_summaries(
    summaries: KeyedSummaries, keys: Sequence[str]
) -> BatchIterator:
    for key, summary in summaries:
        columns = [
            *(pa.repeat(value, 1) for value in key),
            pa.array([pickle.dumps(summary, 5)], pa.binary()),
        ]
        yield pa.record_batch(columns, names=[*keys, "summary"])


def _iter_keys(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterable[tuple]:
    return zip(*(batch[name] for name in keys)) if keys else [()] * len(batch)


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> KeyedSummaries:
    for batch in batches:
        for key, summary in zip(_iter_keys(batch, keys), batch["summary"]):
            yield key, pickle.loads(summary.as_buffer())


def _combine_by_key(summaries: KeyedSummaries, combine: Combiner) -> KeyedSummaries:
    """Combine summaries by key in bounded memory. If the input is sorted by key, each key is emitted exactly once."""
    open_groups = {}
    for key, summary in summaries:
        open_groups[key] = (
            combine(open_groups[key], summary) if key in open_groups else summary
        )
        if len(open_groups) > _MAX_OPEN_GROUPS:
            oldest_key = next(iter(open_groups))
            yield oldest_key, open_groups.pop(oldest_key)
    yield from open_groups.items()
