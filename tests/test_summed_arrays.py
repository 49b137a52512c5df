"""Tests for the distributed summation of arrays in a training step."""

from collections import Counter

import numpy as np
import pytest
from pyspark import RDD

from sensorlens.operators import tensors


def test_large_array_sum_is_split_evenly_across_tasks(spark, monkeypatch):
    original_collect = RDD.collect
    partition_size_counts = Counter()

    def count_and_collect(rdd):
        partitions = original_collect(rdd.glom())
        partition_size_counts.update(map(len, partitions))
        return [entry for partition in partitions for entry in partition]

    monkeypatch.setattr(RDD, "collect", count_and_collect)
    ones = tensors.TensorRows(
        spark.range(4, numPartitions=4),
        (),
        lambda batch: {"kernel": np.ones((4096, 128))},
        4,
    )
    assert np.array_equal(ones.sum_arrays(2**22)["kernel"], np.full(4096 * 128, 4))
    assert partition_size_counts == {2: 4}


@pytest.mark.parametrize(
    ("n_rows", "tasks", "n_bytes"),
    [(5, 1, 0), (97, 2, 0), (97, 2, 2**22), (300, 2, 2**22)],
)
def test_factored_and_dense_matrices_sum_to_matrix_product(
    spark, n_rows, tasks, n_bytes
):
    def make_factors(ids):
        return (
            np.add.outer(ids, np.arange(1500.0)) % 7,
            np.add.outer(ids, np.arange(100.0)) % 5,
        )

    def compute(batch):
        return {
            "kernel": tensors.FactoredMatrix.if_smaller(
                *make_factors(batch["id"].to_numpy())
            )
        }

    sums = tensors.TensorRows(
        spark.range(n_rows, numPartitions=tasks), (), compute, tasks
    ).sum_arrays(n_bytes)
    left, right = make_factors(np.arange(n_rows))
    assert np.array_equal(sums["kernel"], (left.T @ right).ravel())
