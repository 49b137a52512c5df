"""Tests for the partial aggregates that each task emits when fitting PCA."""

import pickle

import numpy as np

from sensorlens.operators.components import _compute_moments, _merge_moments
from sensorlens.schemas import GRID_SHAPE


def test_moments_store_only_lower_triangle_of_covariance():
    grids = np.random.default_rng(0).random((7, *GRID_SHAPE))
    moments = _merge_moments(_compute_moments(grids[:3]), _compute_moments(grids[3:]))
    assert len(pickle.dumps(moments, 5)) < 0.55 * 256 * 64 * 64 * 8
    np.testing.assert_allclose(
        moments[2][1, 9] / 6, np.cov(grids[:, 1, 9].T)[np.tril_indices(64)], atol=1e-14
    )
