import hashlib
import random
import re

import pytest

from sensorlens.llm import queries
from sensorlens.llm.suffix_dedup import remove_repeats
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows


def brute_force_dedup(rows, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **settings):
    result = remove_repeats(
        make_documents_df(spark, rows), length, **settings
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept_bytes)
        for row in result
    }
    assert actual == {
        doc_id: tuple(rest) for doc_id, *rest in brute_force_dedup(rows, length)
    }


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(corpus, 100)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, corpus_dir), expected)
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)


@pytest.mark.parametrize(
    "settings",
    [{}, {"max_anchor_pieces": 3, "memory_bytes": 2**17}],
    ids=["plain", "crowded"],
)
def test_handles_shared_passages_duplicates_and_periodic_texts(spark, settings):
    passage = generate_text(0, 60)
    min_length_text = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 99, 30)}"
            for seed in range(1, 20)
        ),
        *[generate_text(50, 80)] * 5,
        *(
            f"1{min_length_text}1",
            f"2{min_length_text[:99]}2",
            f"3{min_length_text}3",
            min_length_text[:50],
            min_length_text[50:],
            "x" * 100,
            "y" * 101,
            "12345" * 21,
        ),
        generate_text(60, 30_000) + passage + generate_text(60, 300),
    ]
    ids = random.Random(2).sample(range(-500, 500), len(texts))
    assert_matches_brute_force(
        spark, [*zip(ids, texts), (None, passage)], 100, **settings
    )


@pytest.mark.parametrize("length", [1, 13])
def test_custom_minimum_match_lengths(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(400))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_treats_duplicate_rows_as_one_document_and_drops_partial_utf8_characters(spark):
    shared_text = "".join(random.Random(3).choices("abcdefgh", k=120))
    other_text = generate_text(4, 40)
    rows = [
        (1, f"{shared_text}é"),
        (1, f"{shared_text}é"),
        (2, f"<{shared_text}è>"),
        (3, f"A{other_text}"),
        (3, f"B{other_text}"),
    ]
    result = (
        remove_repeats(make_documents_df(spark, rows))
        .orderBy("doc_id", "n_removed")
        .collect()
    )
    assert [row.kept_text for row in result[:3]] == [
        f"{shared_text}é",
        f"{shared_text}é",
        "<>",
    ]
    assert result[2].kept_bytes == b"<\xa8>"
    assert [row.n_removed for row in result[3:]] == [0, len(other_text.encode())]


def test_adjacent_duplicate_rows_are_not_treated_as_repeats(spark):
    duplicates_df = make_documents_df(spark, [(1, "x" * 100)] * 3).coalesce(1)
    assert_same_rows(remove_repeats(duplicates_df).select("n_removed"), [(0,)] * 3)
