"""Helpers for building small test corpora that cover edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003spaces\x1c\x85 and a \x00 byte",
    "ÉCOLE école İstanbul ǅ 漢字かな 🙂🙂 e\u0301 𝔘",
    "it's   they're\n\n\n  we'll've 1234 5.6 <|endoftext|> ...!?  ",
    "a" * 700,
    "ab " * 150,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo the ing ér ün ço An Or 7".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).strip()


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_dataframe(spark, rows, schema).repartition(3)


def min_id_per_component(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each index's connected component. ``edges`` are pairs of indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for index in components[left]:
                components[index] = components[left]
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
