"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output and the input table directory. ``run`` checkpoints
every stage as Parquet on shared storage, so losing an executor only reruns tasks of the current stage.

Null texts are treated as empty, duplicate rows and null IDs are handled as described in ``sensorlens.llm``,
columns outside the ``documents`` schema are dropped, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.byte_bpe import encode
from sensorlens.llm.mixing import mix_sources
from sensorlens.llm.quality import apply_quality_rules
from sensorlens.llm.queries import (
    read_corpus_table,
    learn_rules_from_labels,
    plan_default_mix,
    load_default_vocabulary,
)
from sensorlens.llm.simhash import drop_near_duplicates
from sensorlens.llm.suffix_dedup import remove_repeats
from sensorlens.workspace import new_temp_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rules or those learned from the labels in ``sf_dir``."""
    return (
        apply_quality_rules(docs, learn_rules_from_labels(spark, sf_dir))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier and recompute ``n_chars``. No rows are dropped."""
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), min_length=100)
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return deduped_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to approximate the target source weights. Copies keep their ID."""
    return mix_sources(docs, plan_default_mix(docs)).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids``, the token count and the SHA-256 of the decoded tokens."""
    vocabulary = load_default_vocabulary()
    encoded_df = encode(docs.select("doc_id", "text", "lang", "source"), vocabulary)
    decoded = vocabulary.decode(F.col("ids"))
    return encoded_df.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "decoded_sha256": F.sha2(decoded, 256)}
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("byte_bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    checkpoint_dir = new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        stage_df = apply_stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
