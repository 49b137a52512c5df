import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sensorlens.llm import components, queries
from sensorlens.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    min_id_per_component,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe


def reference_simhash(text):
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(zip(ids, fingerprints, min_id_per_component(ids, edges)))


def generate_near_duplicate_chain():
    words = generate_text(0, 1500).split(" ")
    for step in range(60):
        words[step * 17] = f"edit{step}"
        yield " ".join(words)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(corpus)
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_bucket", [8192, 12], ids=["plain", "divided"])
def test_handles_transitive_near_duplicates_and_edge_cases(spark, max_bucket):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generate_near_duplicate_chain(),
                "two\twords",
                generate_text(5, 45_000),
            ]
        )
    )
    rows += [rows[20], (None, "one"), (None, "alone with no ID")]
    expected = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), max_bucket=max_bucket
        ),
        expected,
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 15


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A  b\nc"),
        (2, "A  b\nc"),
        (None, "a b c"),
        (None, "x"),
        (None, "y"),
        (2, "z"),
    ]
    expected = [(2, "A  b\nc"), (None, "x"), (None, "y"), (2, "z"), (9, None)]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, [*rows, (9, None), (10, "")])),
        expected,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = random.Random(radius)
    cluster_centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        rng.choice(cluster_centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    ]
    bucket_ends = np.repeat([1, 64, 70, 256, 400], [1, 63, 6, 186, 144])
    actual = [
        pair
        for index_arrays in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*index_arrays)
    ]
    pairs = combinations(range(400), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if b < bucket_ends[a]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_connected_components_of_path_and_star_over_multiple_contractions(spark):
    node_ids = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(node_ids[:299], node_ids[1:300]),
        *((node_ids[300], leaf) for leaf in node_ids[301:598]),
        tuple(node_ids[598:]),
    ]
    values = [7 * node % 601 for node in range(600)]
    nodes_df = create_dataframe(spark, list(enumerate(values)), "node long, value long")
    result = components.compute_component_minima(
        nodes_df,
        create_dataframe(spark, edges * 2, "node long, other long"),
        links_per_task=40,
    )
    assert_same_rows(result, enumerate(min_id_per_component(values, edges)))
