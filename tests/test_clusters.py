from datetime import date

import numpy as np
import pytest

from sensorlens.operators.clusters import cluster_around_classes
from sensorlens.operators.tensors import PackingSpec, TensorRows
from sensorlens.schemas import LABELS_SCHEMA
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

DAY = date(2024, 2, 23)


@pytest.mark.parametrize("spike", [0.0, 1e20])
def test_clustering_matches_full_kmeans_with_fewer_image_computations(spark, spike):
    points = np.random.default_rng(0).random((400, 8))
    points[-3:, 0] += spike * np.array([1, 0.1, 1e-3])
    centroids = points[:3].copy()
    for _ in range(11):
        distances = np.square(points[:, None] - centroids).mean(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)

    computed_count = spark.sparkContext.accumulator(0)

    def compute_images(batch):
        computed_count.add(len(batch))
        return np.stack([np.frombuffer(raw) for raw in batch["tensor"].to_pylist()])

    rows = [(str(i), DAY, point.tobytes()) for i, point in enumerate(points)]
    points_df = create_dataframe(
        spark, rows, "device_id string, reading_day date, tensor binary"
    ).repartition(2)
    images = TensorRows(
        points_df,
        ("tensor",),
        compute_images,
        2,
        PackingSpec((), lambda batch: batch["tensor"]),
    )
    labels_df = create_dataframe(
        spark, [(str(i), DAY, i, "train", None) for i in range(3)], LABELS_SCHEMA
    )
    expected = [
        (str(i), DAY, point_distances.argmin(), point_distances.min())
        for i, point_distances in enumerate(distances)
    ]
    assert_same_rows(cluster_around_classes(images, labels_df), expected)
    assert computed_count.value < 6 * len(points)
