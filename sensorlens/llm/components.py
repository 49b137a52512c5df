"""Connected components of the near-duplicate graph.

The graph is contracted iteratively, following Bögeholz, Brand and Todor, "In-database Connected Component Analysis"
(2020): each node is replaced by the lowest-hashing node among itself and its neighbours. This takes a logarithmic
number of iterations even for long chains, and partial aggregation and salted joins handle skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.operators.skew import join_lookup
from sensorlens.workspace import scratch_folder

EDGES_PER_TASK = 200_000


def compute_component_minima(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, least) for each node with an edge, where ``least`` is the minimum ``value`` in its component.

    ``nodes`` has one row per ``node``, and ``edges`` has the columns ``node`` and ``other``, all non-null longs.
    Once contraction leaves at most ``links_per_task`` edges, the remaining graph is processed in a single task.
    """
    with scratch_folder(nodes.sparkSession, "components") as folder:
        edges = stage_table(edges.select("node", "other"), f"{folder}/links")
        label_mappings = []
        for iteration in count():
            label_mappings.append(
                stage_checkpoint(_find_min_neighbours(edges, seed=iteration))
            )
            edges = stage_table(
                _contract_edges(edges, label_mappings[-1]),
                f"{folder}/links-{iteration}",
            )
            if edges.count() <= links_per_task:
                break
        labels = edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, label long"
        )
        for label_mapping in reversed(label_mappings):
            labels = join_lookup(
                label_mapping, labels.toDF("label", "final"), ["label"], "left"
            )
            labels = labels.select("node", F.coalesce("final", "label").alias("label"))
        labeled_nodes = stage_checkpoint(
            labels.join(nodes.select("node", "value"), "node")
        )
    minima = labeled_nodes.groupBy("label").agg(F.min("value").alias("least"))
    return join_lookup(labeled_nodes, minima, ["label"]).select("node", "least")


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place (union-find). ``labels`` maps each index to its set's minimum."""
    while True:
        left, right = labels[left], labels[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    node_if_lower = F.when(
        F.xxhash64(F.lit(seed), "node") < F.xxhash64(F.lit(seed), "other"),
        F.col("node"),
    )
    return (
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            node_if_lower.otherwise(F.col("other")).alias("lower"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min_by("lower", F.xxhash64(F.lit(seed), "lower")).alias("label"))
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    source_labeled = join_lookup(edges, label_mapping.toDF("node", "first"), ["node"])
    return (
        join_lookup(source_labeled, label_mapping.toDF("other", "second"), ["other"])
        .filter(F.col("first") != F.col("second"))
        .select(
            F.least("first", "second").alias("node"),
            F.greatest("first", "second").alias("other"),
        )
        .distinct()
    )


def _label_remaining_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints).ravel(), return_inverse=True
        )
        labels = np.arange(len(nodes))
        union_labels(labels, indices[0::2], indices[1::2])
        yield pa.record_batch({"node": nodes, "label": nodes[labels]})
