import math
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlens.llm import queries, queries_sql
from sensorlens.llm.embedding_dedup import (
    GridConfig,
    find_candidate_block_pairs,
    near_duplicate_vectors,
    plan_waves,
)
from tests.llm.support import min_id_per_component
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe, read_rows


def brute_force_links(rows):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector) in enumerate(rows)
        if vector
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    }
    pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= 0.95]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    ids = [vec_id for vec_id, _ in rows]
    component_ids = min_id_per_component(ids, edges)
    return [
        (vec_id, degree, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, degree, component_id in zip(ids, degrees, component_ids)
    ]


def test_query_matches_sql_with_injected_near_duplicates(spark, corpus_dir, tmp_path):
    vectors = np.array(
        [row[1] for row in read_rows(corpus_dir, "embeddings")], np.float32
    )
    noise = (
        np.random.default_rng(0)
        .normal(0, 0.04, (200, vectors.shape[1]))
        .astype(np.float32)
    )
    augmented_vectors = [*vectors, *(vectors[np.arange(200) % 50] + noise)]
    pq.write_table(
        pa.table(
            {"vec_id": range(len(augmented_vectors)), "embedding": augmented_vectors}
        ),
        tmp_path / "embeddings.parquet",
    )
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries_sql.EMBEDDING_NEAR_DEDUP).fetchall()
    assert_same_rows(queries.embedding_near_dedup(spark, str(tmp_path)), expected)
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 200


@pytest.mark.parametrize(
    "grid",
    [GridConfig(), GridConfig(n_axes=3, block_rows=24, tile_rows=5)],
    ids=["one block", "many blocks"],
)
def test_handles_transitive_matches_duplicates_and_invalid_vectors(spark, grid):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(600, 6)) * [3, 3, 2, 2, 1, 0.3]).tolist()
    scaled_vectors = [
        [value * factor for value in vectors[0]]
        for factor in (1, 1, 2, -1, 1e300, 1e-300)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        *([value, 1, 1, 1, 1, 1] for value in (None, math.nan, math.inf)),
    ]
    mixed_dim_vectors = [
        [1.0],
        [2.0],
        [1.0, 0.0],
        [1.0, -0.0],
        vectors[1] + [0.0],
        vectors[1] + [0.1],
    ]
    rows = list(
        enumerate(
            vectors
            + scaled_vectors
            + invalid_vectors * 2
            + mixed_dim_vectors
            + [vectors[2]] * 200
        )
    )
    rows += [rows[5], (None, vectors[6]), (None, None)]
    embeddings_df = create_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    result = near_duplicate_vectors(embeddings_df, grid=grid)
    assert_same_rows(result.drop("embedding"), brute_force_links(rows))


def test_distant_block_pairs_are_pruned(spark):
    collinear_points = [
        (2, block, [block + offset, 0.0])
        for block in range(300)
        for offset in (0.0, 0.8)
    ]
    pairs_df = find_candidate_block_pairs(
        create_dataframe(
            spark, collinear_points, "width int, block long, point array<double>"
        ),
        n_axes=2,
        epsilon=0.3,
    )
    assert_same_rows(
        pairs_df,
        [
            (2, left, right)
            for left in range(300)
            for right in (left, left + 1)
            if right < 300
        ],
    )


@pytest.mark.parametrize("n_blocks", [30, 150])
def test_waves_cover_each_pair_once_with_bounded_block_replication(spark, n_blocks):
    pairs = [
        (64, left, right) for right in range(n_blocks) for left in range(right + 1)
    ]
    compared_pairs = []
    for required_blocks_df, _ in plan_waves(
        create_dataframe(spark, pairs, "width int, left long, right long"),
        block_rows=4096,
    ):
        rows = required_blocks_df.collect()
        assert max(Counter(row.block for row in rows).values()) <= 6
        compared_pairs += [
            (row.width, row.block, right) for row in rows for right in row.rights
        ]
    assert sorted(compared_pairs) == sorted(pairs)
