"""K-means clustering of images, initialized with the mean image of each class.

Full images are too large to store and too expensive to recompute in every iteration. Each is stored as a sketch,
quantized to one byte per cell, along with its exact quantization error. An iteration recomputes only the images whose
sketch cannot rule out a change of cluster, so assignments are identical to those of the full images.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.examples import TRAIN, get_valid_labels
from sensorlens.operators.skew import join_lookup
from sensorlens.operators.tensors import TensorRows
from sensorlens.schemas import DEVICE_DAY, N_CLASSES
from sensorlens.workspace import materialize

_SKETCH_COLUMNS = {
    "sketch": "binary",
    "sketch_low": "double",
    "sketch_step": "double",
    "sketch_error": "double",
}

# Tolerance for floating-point error in a squared distance, relative to the squared norms involved.
_ROUNDING_TOLERANCE = 1e-9

# Recompute a cluster's sum once the magnitude added to and removed from any cell exceeds this much per member.
# This limits accumulated rounding error, e.g. after an image with a large spike leaves the cluster.
_MAX_TURNOVER = 1e3

# Dequantized images and the Euclidean distance of each from its original.
Sketches = tuple[np.ndarray, np.ndarray]


def cluster_around_classes(
    images: TensorRows, labels: DataFrame, iterations: int = 10
) -> DataFrame:
    """Assign each daily image a ``cluster_id`` and its mean squared ``distance`` to that cluster's centroid.

    The cluster ID is the class that seeded the centroid, which rules out MLlib's k-means because it does not accept
    initial centroids. Returns an empty DataFrame if there are no training examples.
    """
    images = images.stored([-1])
    train_labels = get_valid_labels(labels).filter(F.col("fold") == TRAIN)
    class_totals = (
        images.with_rows(join_lookup(images.rows, train_labels, DEVICE_DAY))
        .then(_sum_by_cluster, "label_class")
        .total()
    )
    if class_totals is None:
        return images.to_frame("cluster_id int, distance double").limit(0)
    counts, sums = class_totals
    cluster_ids = np.flatnonzero(counts).astype(np.int32)
    centroids = sums[cluster_ids] / counts[cluster_ids]
    centroids = _run_kmeans(_with_sketches(images), cluster_ids, centroids, iterations)
    assignments = images.then(
        lambda tensors: _find_nearest_centres(tensors, cluster_ids, centroids)
    )
    return assignments.to_frame("cluster_id int, distance double")


def _run_kmeans(
    images: TensorRows, cluster_ids: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Run k-means and return the final centroids. Cluster sums are updated incrementally from reassigned images."""
    counts, (sums, turnover) = np.zeros((N_CLASSES, 1)), np.zeros(
        (2, N_CLASSES, centroids.shape[1])
    )
    prev_centroids = None
    is_stale = np.ones(N_CLASSES, bool)
    for _ in range(iterations):
        if prev_centroids is not None:
            for total, delta in zip(
                (counts, sums, turnover),
                _compute_cluster_deltas(images, cluster_ids, prev_centroids, centroids),
            ):
                total += delta
            is_stale = turnover.max(axis=1) > _MAX_TURNOVER * counts[:, 0]
        if is_stale.any():
            for total, recomputed in zip(
                (counts, sums),
                _compute_cluster_totals(
                    images, cluster_ids, centroids, is_stale[cluster_ids]
                ),
            ):
                total[is_stale] = recomputed[is_stale]
            turnover[is_stale] = 0
        new_centroids = np.divide(
            sums[cluster_ids],
            counts[cluster_ids],
            out=centroids.copy(),
            where=counts[cluster_ids] > 0,
        )
        prev_centroids = centroids
        centroids = new_centroids
        if np.array_equal(prev_centroids, centroids):
            break
    return centroids


def _compute_cluster_totals(
    images: TensorRows,
    cluster_ids: np.ndarray,
    centroids: np.ndarray,
    cluster_mask: np.ndarray,
) -> tuple:
    """Compute per-cluster counts and sums. They are only complete for the clusters selected by ``cluster_mask``."""
    candidate_filter = _make_candidate_filter(centroids)
    candidate_images = _filter_by_sketch(
        images, lambda sketches: candidate_filter(sketches)[:, cluster_mask].any(axis=1)
    )
    return candidate_images.then(
        lambda tensors: _sum_by_cluster(
            tensors, _find_nearest_centres(tensors, cluster_ids, centroids)[0]
        )
    ).total()


def _compute_cluster_deltas(
    images: TensorRows,
    cluster_ids: np.ndarray,
    prev_centroids: np.ndarray,
    centroids: np.ndarray,
) -> tuple:
    """Compute each cluster's count and sum deltas after a centroid update, and the total magnitude added or removed."""
    old_filter = _make_candidate_filter(prev_centroids)
    new_filter = _make_candidate_filter(centroids)

    def compute_deltas(tensors: np.ndarray) -> tuple[np.ndarray, ...]:
        old_membership, new_membership = (
            np.eye(N_CLASSES)[
                :, _find_nearest_centres(tensors, cluster_ids, centroid_set)[0]
            ]
            for centroid_set in (prev_centroids, centroids)
        )
        signs = new_membership - old_membership
        return (
            signs.sum(axis=1, keepdims=True),
            signs @ tensors,
            np.abs(signs) @ np.abs(tensors),
        )

    return (
        _filter_by_sketch(
            images,
            lambda sketches: (old_filter(sketches) | new_filter(sketches)).sum(axis=1)
            > 1,
        )
        .then(compute_deltas)
        .total()
    )


def _with_sketches(images: TensorRows) -> TensorRows:
    def quantize(tensors: np.ndarray) -> tuple:
        low = tensors.min(axis=1, keepdims=True)
        step = np.ptp(tensors, axis=1, keepdims=True) / 255
        quantized = np.rint((tensors - low) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )
        errors = np.linalg.norm(quantized * step + low - tensors, axis=1)
        return (
            pa.array([row.tobytes() for row in quantized], pa.binary()),
            low[:, 0],
            step[:, 0],
            errors,
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SKETCH_COLUMNS.items()
    )
    return images.with_rows(
        materialize(replace(images, sources=()).then(quantize).to_frame(schema)),
        *_SKETCH_COLUMNS,
    )


def _filter_by_sketch(
    images: TensorRows, predicate: Callable[[Sketches], np.ndarray]
) -> TensorRows:
    """Compute only the images whose sketches satisfy ``predicate``. The resulting batches may be empty."""
    compute_exact = images.compute

    def compute_filtered(batch: pa.RecordBatch) -> np.ndarray:
        quantized, *quantization_params = batch.select(list(_SKETCH_COLUMNS)).columns
        low, step, errors = (
            column.to_numpy()[:, None] for column in quantization_params
        )
        dequantized = (
            np.stack([np.frombuffer(raw.as_buffer(), np.uint8) for raw in quantized])
            * step
        )
        dequantized += low
        is_selected = predicate((dequantized, errors))
        return (
            compute_exact(batch.filter(is_selected))
            if is_selected.any()
            else dequantized[:0]
        )

    return replace(images, compute=compute_filtered)


def _make_candidate_filter(centroids: np.ndarray) -> Callable[[Sketches], np.ndarray]:
    """Build a function that flags, for each sketch, the centroids that could be nearest to the original image.

    Moving a point by ``e`` changes the difference between its squared distances to two centroids by at most
    ``2 * e * d``, where ``d`` is the distance between those centroids.
    """
    norms = np.linalg.norm(centroids, axis=1)
    pairwise_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)

    def compute_candidate_mask(sketches: Sketches) -> np.ndarray:
        dequantized, errors = sketches
        scores = norms**2 - 2 * (dequantized @ centroids.T)
        nearest = scores.argmin(axis=1)
        norm_bound = (
            np.sqrt(np.einsum("np,np->n", dequantized, dequantized))[:, None]
            + errors
            + norms[nearest, None]
            + norms
        )
        return ~(
            scores - scores.min(axis=1, keepdims=True)
            > 2 * errors * pairwise_distances[nearest]
            + _ROUNDING_TOLERANCE * norm_bound**2
        )

    return compute_candidate_mask


def _sum_by_cluster(
    tensors: np.ndarray, assignments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    membership = (np.arange(N_CLASSES)[:, None] == assignments).astype(np.float64)
    return membership.sum(axis=1, keepdims=True), membership @ tensors


def _find_nearest_centres(
    tensors: np.ndarray, cluster_ids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    diffs = (centroids - tensor for tensor in tensors)
    distances = np.array([np.einsum("kp,kp->k", diff, diff) for diff in diffs]).reshape(
        -1, len(centroids)
    )
    distances /= centroids.shape[1]
    return cluster_ids[distances.argmin(axis=1)], distances.min(axis=1)
