"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables, and processes a full table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from the directory set in
the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.byte_bpe import Vocabulary, concatenate_pieces, encode
from sensorlens.llm.chunk_dedup import remove_repeated_chunks
from sensorlens.llm.decision_lists import DecisionList
from sensorlens.llm.embedding_dedup import near_duplicate_vectors
from sensorlens.llm.mixing import count_copies, plan_mix
from sensorlens.llm.ngram_scoring import score_documents
from sensorlens.llm.quality import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from sensorlens.llm.simhash import find_near_duplicate_groups
from sensorlens.llm.suffix_dedup import remove_repeats
from sensorlens.llm.token_counts import count_tokens
from sensorlens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from sensorlens.sources.tables import table_path

TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals after deduplicating 100-byte substrings, keeping the first occurrence of each."""
    return _build_removal_report(
        remove_repeats(read_corpus_table(spark, data_dir, "documents"), min_length=100)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stupid_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model. Duplicates score high and gibberish scores low."""
    return score_documents(read_corpus_table(spark, data_dir, "documents"), order=3)


def content_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals after dropping runs of duplicate chunks that span at least 100 bytes."""
    return _build_removal_report(
        remove_repeated_chunks(
            read_corpus_table(spark, data_dir, "documents"), min_run=100
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels."""
    evaluated_df = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        learn_rules_from_labels(spark, data_dir),
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    vocabulary = load_default_vocabulary()
    encoded_df = encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
    )
    return encoded_df.select("doc_id", *_token_digests(vocabulary))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's link-based trust scores."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its component, and whether it is kept."""
    components_df = near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    copies_df = count_copies(documents, plan_default_mix(documents))
    sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def load_default_vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(tokenizer_path("byte_bpe_50k.tiktoken"))


def plan_default_mix(documents: DataFrame) -> DataFrame:
    return plan_mix(documents, SOURCE_WEIGHTS, total_share=1.5, max_rate=2.0)


def learn_rules_from_labels(spark: SparkSession, data_dir: str) -> DecisionList:
    return learn_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def _token_digests(vocabulary: Vocabulary) -> list[Column]:
    """Return the token count and SHA-256 digests of ``ids`` (as little-endian 32-bit integers) and the decoded bytes."""
    ids = F.col("ids")
    packed_ids = concatenate_pieces(
        ids, [token_id.to_bytes(4, "little") for token_id in range(vocabulary.size)]
    )
    return [
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(packed_ids, 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    ]


def _build_removal_report(deduplicated_df: DataFrame) -> DataFrame:
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
