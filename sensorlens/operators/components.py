"""Principal component analysis (PCA) of the scalograms, fitted per sensor and scale over the 64 time bins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.tensors import TensorRows
from sensorlens.schemas import GRID_SHAPE, N_BINS, N_SCALES, SENSORS

Moments = tuple[int, np.ndarray, np.ndarray]

# Every task shuffles 256 scatter matrices. They are symmetric, so only their lower triangles are stored.
_ROWS, _COLUMNS = np.tril_indices(N_BINS)


def _compute_moments(grids: np.ndarray) -> Moments:
    """Compute the count, means and scatter matrices.

    The data is shifted by the first grid so that identical grids have exactly zero scatter.
    """
    shifted = grids - grids[0]
    shifted_mean = shifted.mean(axis=0)
    centred = np.ascontiguousarray(np.moveaxis(shifted - shifted_mean, 0, 2))
    scatter = (centred.swapaxes(2, 3) @ centred).reshape(*shifted_mean.shape[:2], -1)
    return (
        len(grids),
        grids[0] + shifted_mean,
        scatter.take(_ROWS * N_BINS + _COLUMNS, axis=2),
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque, which avoids catastrophic cancellation."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    scatter = (delta * (left[0] * right[0] / count)).take(_ROWS, axis=2) * delta.take(
        _COLUMNS, axis=2
    )
    scatter += left[2]
    scatter += right[2]
    return count, left[1] + delta * (right[0] / count), scatter


def fit_components(grids: TensorRows, n_components: int = 3) -> DataFrame:
    """Fit the top principal components in a single pass.

    Returns each component's explained variance, explained variance ratio, ``mean`` and unit ``vector``. Each vector's
    sign is chosen so that its entries have a positive sum. The result is empty with fewer than two series.
    """

    def compute_components(moments: Moments) -> list:
        count, mean, scatter = moments
        covariance = np.zeros((*mean.shape, N_BINS))
        covariance[..., _ROWS, _COLUMNS] = scatter / max(count - 1, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
        shape = (len(SENSORS), N_SCALES, n_components if count > 1 else 0)
        channel, scale, rank = (axis.ravel() for axis in np.indices(shape, np.int32))
        variance = eigenvalues[channel, scale, N_BINS - 1 - rank].clip(min=0)
        vector = eigenvectors[channel, scale, :, N_BINS - 1 - rank]
        trace = np.trace(covariance, axis1=2, axis2=3)[channel, scale]
        return [
            np.array(SENSORS)[channel],
            scale + 1,
            rank + 1,
            variance,
            pa.array(variance / np.where(trace > 0, trace, 1), mask=trace == 0),
            np.full(len(rank), count),
            mean[channel, scale],
            np.where(vector.sum(axis=1, keepdims=True) < 0, -vector, vector),
        ]

    schema = (
        "sensor string, scale int, component int, explained_variance double, explained_ratio double, "
        "n_series long, mean array<double>, vector array<double>"
    )
    return grids.reduce(
        (), _compute_moments, _merge_moments, compute_components, schema
    )


def project_onto_components(grids: TensorRows, components: DataFrame) -> DataFrame:
    """Add ``scores``, the projection onto the first principal component of each sensor and scale.

    Returns an empty DataFrame if there are no components.
    """
    means, vectors = np.zeros((2, *GRID_SHAPE))
    first_components = components.filter(F.col("component") == 1).take(
        len(SENSORS) * N_SCALES + 1
    )
    if len(first_components) not in (0, len(SENSORS) * N_SCALES):
        raise ValueError("There must be one first component for every sensor and scale")
    for row in first_components:
        index = SENSORS.index(row.sensor), row.scale - 1
        means[index], vectors[index] = row.mean, row.vector
    projected = grids.then(
        lambda tensors: np.einsum("ncsb,csb->ncs", tensors - means, vectors)
    )
    return projected.to_frame("scores array<double>").filter(
        F.lit(bool(first_components))
    )
