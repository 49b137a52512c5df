from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlens.llm import queries
from sensorlens.llm.mixing import count_copies, mix_sources, plan_mix
from tests.llm.support import make_documents_df, split_words
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_targets_match_hand_computed_values(spark):
    # The budget is 1.5 * 400 words. B is capped at 20 and the empty source at 0. é would get 5/9 of the remaining 580, so it
    # is capped at 280. That leaves 300 for a and null, which have equal weights: a is capped at 140 and null gets 160.
    sizes = {"B": 10, "a": 70, "b": 0, "é": 140, None: 180}
    rows = [
        (doc_id, "w " * size or None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    expected = [
        ("B", 10, 5.0, 20.0, 2.0),
        ("a", 70, 2.0, 140.0, 2.0),
        ("b", 0, 1.0, 0.0, 0.0),
        ("é", 140, 5.0, 280.0, 2.0),
        (None, 180, 2.0, 160.0, 160 / 180),
    ]
    assert_same_rows(
        plan_mix(make_documents_df(spark, rows, SOURCED_DOCUMENT_SCHEMA), (5, 2, 1)),
        expected,
    )


def test_query_allocates_full_budget(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents")
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets, budget = {}, 1.5 * sizes.total()
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        share = weights[source] / sum(
            weight
            for other_source, weight in weights.items()
            if other_source not in targets
        )
        targets[source] = min(
            2.0 * sizes[source], (budget - sum(targets.values())) * share
        )
    result = queries.source_mix(spark, corpus_dir)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source, _ in rows
    ]
    assert_same_rows(result.select("doc_id", "size", "source_size", "target"), expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result.collect())


def test_mix_approximates_targets_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 9), ("x", "x", "y", None)[doc_id % 4])
        for doc_id in range(12_000)
    ]
    documents_df = make_documents_df(
        spark,
        [*rows, (None, None, "y"), rows[0], (-1, "w " * 100, "unlisted")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    plan_df = plan_mix(documents_df, {"x": 1, "y": 3, None: 2}, total_share=0.9)
    mixed_df = mix_sources(documents_df, plan_df)
    sampled_word_counts = dict(
        mixed_df.groupBy("source").agg(F.sum(F.length("text") / 2)).collect()
    )
    assert sampled_word_counts == pytest.approx(
        {row.source: row.target for row in plan_df.collect() if row.target}, rel=0.05
    )
    assert_same_rows(mixed_df, mix_sources(documents_df.repartition(7), plan_df))
    assert_same_rows(
        mixed_df.select("source", "copy").distinct(),
        [("x", 0), ("y", 0), ("y", 1), (None, 0), (None, 1)],
    )
    assert (
        not count_copies(documents_df, plan_df, seed=1)
        .exceptAll(count_copies(documents_df, plan_df))
        .isEmpty()
    )
