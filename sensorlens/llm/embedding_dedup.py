"""Near-duplicate vector detection with an exact similarity self-join (Böhm et al., "Epsilon Grid Order", 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, even after
projection onto the leading principal axes. Vectors are sorted by their cell in a grid of that width, so a contiguous
interval has a small bounding box. Interval pairs are split recursively, and any pair whose bounding boxes are more
than epsilon apart is pruned. Spark runs the recursion down to block pairs, and each task continues it down to tiles
that are compared with a single matrix multiplication.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions have no dominant axes; the
join stays exact and balanced, but compute grows quadratically with the number of vectors. Disk usage does not: blocks
are shuffled in panels, and panel pairs are processed in waves that each release their shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.columns import evaluate_once
from sensorlens.llm.arrays import sizes_to_offsets, expand_counts
from sensorlens.llm.columns import stash_columns, restore_columns
from sensorlens.llm.components import compute_component_minima, union_labels
from sensorlens.llm.staging import stage_checkpoint
from sensorlens.operators.skew import join_lookup, with_row_numbers, compute_task_count

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_MAX_FITTED_COMPONENTS = 1024
_FAN_OUT = 16
_PANEL_BYTES = 24 * 2**20
_PANEL_PAIRS_PER_CORE = 2
_PANEL_PAIR_KEY = ("width", "left_panel", "right_panel")

# Number of panels each panel is paired with per wave, which bounds the copies of a vector on disk at once.
_COPIES_PER_WAVE = 6

# Prevents rounding errors in a bounding box from pruning a pair that lies exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GridConfig:
    """Tuning options: number of principal axes, and vectors per block and per tile. None affects the result."""

    n_axes: int = 16
    block_rows: int = 4096
    tile_rows: int = 256


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` is the
    number of other rows directly linked, ``component_id`` is the smallest ID in the row's connected component, and
    ``kept`` is true if that is the row's own ID. Vectors that are null, empty, all zero or contain a null or
    non-finite element are never linked, nor are vectors of different lengths. Exact duplicates are linked to each
    other. A row with a null ID is never kept.
    """
    if not -1 <= threshold < 1:
        raise ValueError("Need -1 <= threshold < 1")
    rows = stash_columns(
        embeddings,
        F.col("vec_id").cast("long").alias("id"),
        evaluate_once(vector=_valid_vector_or_null()),
    )
    rows = rows.withColumns(
        {name: F.xxhash64(F.lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    distinct_vectors = stage_checkpoint(
        rows.filter(F.col("vector").isNotNull())
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("value"))
        .withColumn("width", F.size("vector"))
    )
    axes = _fit_principal_axes(distinct_vectors, grid.n_axes)
    epsilon = math.sqrt(2 - 2 * threshold)
    points = _assign_grid_blocks(distinct_vectors, axes, epsilon, grid.block_rows)
    matches = _join_blocks(
        points,
        find_candidate_block_pairs(points, grid.n_axes, epsilon),
        axes,
        threshold,
        grid,
    )

    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    component_minima = compute_component_minima(
        points, matches.filter(F.col("node") != F.col("other"))
    )
    results = (
        points.join(neighbor_counts, "node", "left")
        .join(component_minima, "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least", "value").alias("component_id"),
        )
    )
    flagged_rows = (
        join_lookup(rows, results, _DIGEST_COLUMNS, "left")
        .withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": F.coalesce("component_id", "id"),
            }
        )
        .withColumn(
            "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
        )
    )
    return restore_columns(flagged_rows, "n_links", "component_id", "kept")


def find_candidate_block_pairs(
    points: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (width, left, right), left <= right, whose ``point`` bounding boxes are within ``epsilon``."""
    boxes = points.select("width", "block", "point", "point").toDF(
        "width", "interval", "low", "high"
    )
    levels = [stage_checkpoint(_merge_bounding_boxes(boxes, 1, n_axes))]
    max_interval = levels[0].agg(F.max("interval")).first()[0] or 0
    while max_interval := max_interval // _FAN_OUT:
        levels.append(
            stage_checkpoint(_merge_bounding_boxes(levels[-1], _FAN_OUT, n_axes))
        )

    def axis_distance(axis: int) -> Column:
        left_above = F.col("left_low")[axis] - F.col("right_high")[axis]
        right_above = F.col("right_low")[axis] - F.col("left_high")[axis]
        return F.greatest(left_above, right_above, F.lit(0.0))

    def explode_children(side: str) -> Column:
        return F.explode(
            F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
        )

    root = F.lit(0).cast("long")
    pairs = (
        levels[-1]
        .filter(F.col("interval") == 0)
        .select("width", root.alias("left"), root.alias("right"))
    )
    for boxes in reversed(levels):
        pairs = stage_checkpoint(
            pairs.withColumn("left", explode_children("left"))
            .join(
                boxes.toDF("width", "left", "left_low", "left_high"), ["width", "left"]
            )
            .withColumn("right", explode_children("right"))
            .filter(F.col("left") <= F.col("right"))
            .join(
                boxes.toDF("width", "right", "right_low", "right_high"),
                ["width", "right"],
            )
            .filter(
                sum(axis_distance(axis) ** 2 for axis in range(n_axes))
                <= epsilon**2 + _FLOAT_TOLERANCE
            )
            .select("width", "left", "right")
        )
    return pairs


def _merge_bounding_boxes(boxes: DataFrame, fan_out: int, n_axes: int) -> DataFrame:
    """Merge the bounding boxes of each group of ``fan_out`` consecutive intervals."""
    return boxes.groupBy(
        "width", F.floor(F.col("interval") / fan_out).alias("interval")
    ).agg(
        F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes))).alias("low"),
        F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes))).alias("high"),
    )


def _valid_vector_or_null() -> Column:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``width``, which never increases pairwise distances."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    starts = sizes_to_offsets(lengths)[:-1]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -exponents.repeat(lengths))
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows, columns = expand_counts(lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[rows[columns < width], columns[columns < width]] = values[columns < width]
    return matrix


def _fit_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the unit vectors as matrix columns, zero-padded to ``n_axes``."""
    most_common = (
        vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    width = min(most_common.width if most_common else 1, _MAX_FITTED_COMPONENTS)

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _normalize_vectors(batch["vector"], width)]
            )
            sums += augmented.T @ augmented
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "moment": sums.take(cells)})

    partial_sums = vectors.select("vector").mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.put(cells.to_numpy(), sums.to_numpy())
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(axes, ((0, 0), (0, n_axes - axes.shape[1])))


def _assign_grid_blocks(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each vector's projected ``point``, its ``block`` in grid cell order, and a unique ``node`` ID."""

    def project(vectors: pa.Array) -> pa.Array:
        points = _normalize_vectors(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    points = vectors.withColumn(
        "point", F.arrow_udf(project, "array<double>")("vector")
    )
    binned = stage_checkpoint(
        points.withColumn(
            "cell",
            F.transform("point", lambda coordinate: F.floor(coordinate / epsilon)),
        )
    )
    n_tasks = compute_task_count(vectors.sparkSession, binned.count(), 32 * block_rows)
    numbered = with_row_numbers(
        binned, ["width"], ["cell", "point", *_DIGEST_COLUMNS], n_tasks
    )
    new_columns = {
        "block": F.floor(F.col("position") / block_rows),
        "node": F.monotonically_increasing_id(),
    }
    return stage_checkpoint(
        numbered.withColumns(new_columns).drop("cell", "group_size")
    )


def _join_blocks(
    points: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    threshold: float,
    grid: GridConfig,
) -> DataFrame:
    """Compare the candidate block pairs and return one row per block pair and linked ``node``.

    ``partners`` is the node's neighbor count within that pair, and ``other`` is a node in its connected component.
    """
    members = F.sort_array(
        F.collect_list(F.struct("position", "node", "copies", "vector"))
    )
    blocks = stage_checkpoint(
        points.groupBy("width", "block").agg(members.alias("members"))
    )

    def compare_panel_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _compare_blocks(batches, axes, threshold, grid.tile_rows)

    wave_matches = [
        stage_checkpoint(
            blocks.join(required_blocks.hint("shuffle_hash"), ["width", "block"])
            .repartition(n_tasks, *_PANEL_PAIR_KEY)
            .groupBy(*_PANEL_PAIR_KEY)
            .applyInArrow(compare_panel_pair, "node long, partners long, other long")
        )
        for required_blocks, n_tasks in plan_waves(pairs, grid.block_rows)
    ]
    return reduce(DataFrame.union, wave_matches)


def plan_waves(pairs: DataFrame, block_rows: int) -> Iterator[tuple[DataFrame, int]]:
    """Split block pairs into waves, yielding the blocks required by each wave's panel pairs and its task count.

    A panel is a run of consecutive blocks, sized by task memory and the number of cores. Each row holds a panel pair,
    one ``block``, and the possibly empty list of right-hand blocks (``rights``) it is compared with in that pair.
    """
    spark = pairs.sparkSession
    parallelism_limit = math.isqrt(
        pairs.count() // (_PANEL_PAIRS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    memory_limit = F.floor(_PANEL_BYTES / (8 * block_rows) / (F.col("width") + 8))
    blocks_per_panel = F.greatest(
        F.least(memory_limit, F.lit(parallelism_limit)), F.lit(1)
    )
    panels = (
        F.floor(F.col(side) / blocks_per_panel).alias(f"{side}_panel")
        for side in ("left", "right")
    )
    panel_pairs = stage_checkpoint(
        pairs.groupBy("width", *panels).agg(
            F.collect_list(F.struct("left", "right")).alias("pairs")
        )
    )
    n_panel_pairs, last_panel = panel_pairs.agg(
        F.count("*"), F.max("right_panel")
    ).first()
    n_waves = (last_panel or 0) // _COPIES_PER_WAVE + 1
    right_blocks = F.filter("pairs", lambda pair: pair["left"] == F.col("block"))[
        "right"
    ]
    for wave in range(n_waves):
        required_blocks = (
            panel_pairs.filter(
                (F.col("left_panel") + F.col("right_panel")) % n_waves == wave
            )
            .withColumn("block", F.explode(F.array_union("pairs.left", "pairs.right")))
            .select(*_PANEL_PAIR_KEY, "block", right_blocks.alias("rights"))
        )
        yield required_blocks, compute_task_count(spark, n_panel_pairs // n_waves, 1)


def _iter_block_pairs(
    batches: Iterable[pa.RecordBatch], axes: np.ndarray
) -> Iterator[tuple]:
    """Yield (index ranges, nodes, copy counts, unit vectors, projected points) for each block pair in a panel pair."""
    blocks, pairs = {}, []
    for row in (row for batch in batches for row in batch.to_struct_array()):
        block, members = row["block"].as_py(), row["members"].values
        unit_vectors = _normalize_vectors(members.field("vector"), row["width"].as_py())
        nodes, copies = (
            members.field(name).to_numpy().copy() for name in ("node", "copies")
        )
        blocks[block] = (
            nodes,
            copies,
            unit_vectors,
            unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]],
        )
        pairs += [(block, right) for right in row["rights"].as_py()]
    for left, right in pairs:
        arrays = (
            blocks[left]
            if left == right
            else [np.concatenate(parts) for parts in zip(blocks[left], blocks[right])]
        )
        size = len(arrays[0])
        yield (
            range(len(blocks[left][0])),
            range(size - len(blocks[right][0]), size),
        ), *arrays


def _compare_blocks(
    batches: Iterable[pa.RecordBatch],
    axes: np.ndarray,
    threshold: float,
    tile_rows: int,
) -> Iterator[pa.RecordBatch]:
    for index_ranges, nodes, copies, unit_vectors, points in _iter_block_pairs(
        batches, axes
    ):
        neighbor_counts = np.zeros(len(nodes), np.int64)
        labels = np.arange(len(nodes))
        for rows, columns in _iter_candidate_tiles(
            points, *index_ranges, 2 - 2 * threshold, tile_rows
        ):
            similarities = (
                unit_vectors[rows.start : rows.stop]
                @ unit_vectors[columns.start : columns.stop].T
            )
            src, dst = np.divmod(
                np.flatnonzero(similarities >= threshold), len(columns)
            )
            src, dst = src + rows.start, dst + columns.start
            src, dst = src[src < dst], dst[src < dst]
            np.add.at(neighbor_counts, src, copies[dst])
            np.add.at(neighbor_counts, dst, copies[src])
            union_labels(labels, src, dst)
        is_linked = neighbor_counts > 0
        yield pa.record_batch(
            {
                "node": nodes[is_linked],
                "partners": neighbor_counts[is_linked],
                "other": nodes[labels[is_linked]],
            }
        )


def _iter_candidate_tiles(
    points: np.ndarray,
    left: range,
    right: range,
    squared_epsilon: float,
    tile_rows: int,
) -> Iterator[tuple[range, range]]:
    """Bisect two intervals down to tiles, pruning pairs that are more than epsilon apart or below the diagonal."""
    boxes, stack = {}, [(left, right)]
    while stack:
        left, right = stack.pop()
        for interval in {left, right} - boxes.keys():
            interval_points = points[interval.start : interval.stop]
            boxes[interval] = interval_points.min(axis=0), interval_points.max(axis=0)
        (left_low, left_high), (right_low, right_high) = boxes[left], boxes[right]
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if left.start >= right.stop or gaps @ gaps > squared_epsilon + _FLOAT_TOLERANCE:
            continue
        if max(len(left), len(right)) <= tile_rows:
            yield left, right
        elif len(left) >= len(right):
            stack += [(left[: len(left) // 2], right), (left[len(left) // 2 :], right)]
        else:
            stack += [
                (left, right[: len(right) // 2]),
                (left, right[len(right) // 2 :]),
            ]
