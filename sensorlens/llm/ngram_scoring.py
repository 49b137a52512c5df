"""Scoring documents with stupid backoff (Brants et al., "Large Language Models in Machine Translation", 2007).

Scoring runs as three relational steps over tables partitioned by n-gram hash:

1. Explode documents into n-grams and aggregate them into the count table.
2. Join the exploded n-grams to the count table, partition by partition.
3. Join the counts back to their documents and sum the scores.

A corpus has several n-grams per word, too many to store one per row. Documents are therefore batched into *blocks*,
and each row holds the distinct n-grams of one block and one partition as arrays. This also mitigates key skew:
even the most frequent word is sent to its partition only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.arrays import split_batches_by_size, run_start_mask, expand_counts
from sensorlens.llm.columns import text_bytes
from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.workspace import scratch_folder

_BLOCKS_SCHEMA = "doc_ids array<long>, lengths array<int>, n_words long, vocabulary binary, words binary"
_EXPLODED_SCHEMA = "block long, partition long, grams array<long>"
_EXPLODED_WITH_COUNTS_SCHEMA = f"{_EXPLODED_SCHEMA}, counts array<int>"
_COUNTS_SCHEMA = "partition long, grams array<long>, counts array<long>"
_JOINED_SCHEMA = "block long, partition long, counts array<long>"
_SCORES_SCHEMA = "doc_id long, n_words long, n_unseen long, log10_score double"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These do not affect the scores.

    A block holds about ``block_bytes`` of text and a partition about ``partition_grams`` n-grams. Partitions are
    shuffled in sequential ``waves``, so that only a fraction of all n-grams is on disk at any time.
    """

    block_bytes: int = 4 * 2**20
    partition_grams: int = 2_000_000
    waves: int = 4


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unseen``, ``log10_score`` and ``perplexity`` for each input row.

    A word's score is the count of the longest known n-gram ending at that word, up to ``order`` words, divided by
    the count of its prefix, or by the total word count for a unigram. Each word dropped from the available context
    multiplies the score by ``backoff``. An unseen word backs off once more and is given a count of one.
    ``log10_score`` is the sum of the log scores, and ``perplexity`` is the reciprocal of the scores' geometric mean.
    Only A-Z are lowercased, n-grams do not cross documents, and words and n-grams are identified by 64-bit hashes.

    Counts come from all texts in ``corpus``. If it is omitted, scoring is leave-one-out: each document is scored
    against all *other* rows of ``documents``, although duplicate rows still contribute to each other's scores.
    A null or empty text has a score of zero and null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("Need order >= 1 and 0 < backoff <= 1")
    leave_one_out = corpus is None
    with scratch_folder(documents.sparkSession, "ngrams") as scratch_dir:
        blocks = corpus_blocks = stage_table(
            _build_word_blocks(documents, config), f"{scratch_dir}/blocks"
        )
        if not leave_one_out:
            corpus_blocks = stage_table(
                _build_word_blocks(corpus.withColumn("doc_id", F.lit(0)), config),
                f"{scratch_dir}/corpus",
            )
        n_document_words, n_corpus_words = (
            df.agg(F.sum("n_words")).first()[0] or 0 for df in (blocks, corpus_blocks)
        )
        n_partitions = max(
            math.ceil(
                order * max(n_document_words, n_corpus_words) / config.partition_grams
            ),
            1,
        )
        wave_size = math.ceil(n_partitions / config.waves)

        joined_waves = []
        for wave_start in range(0, n_partitions, wave_size):
            explode = partial(
                _explode_ngrams,
                order=order,
                n_partitions=n_partitions,
                wave=range(wave_start, wave_start + wave_size),
            )
            # An n-gram with a count of one appears in no other document, so leave-one-out scoring can safely prune it.
            counts = _build_count_table(
                corpus_blocks.mapInArrow(explode, _EXPLODED_WITH_COUNTS_SCHEMA),
                min_count=2 if leave_one_out else 1,
            )
            exploded = blocks.mapInArrow(
                partial(explode, with_counts=False), _EXPLODED_SCHEMA
            )
            joined_waves.append(
                _stage_joined_counts(
                    exploded, counts, f"{scratch_dir}/joined-{wave_start}"
                )
            )

        def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(
                block, counts, order, backoff, n_corpus_words, leave_one_out
            )

        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, joined_waves).groupBy("block")
        )
        scores = stage_checkpoint(cogrouped.applyInArrow(sum_scores, _SCORES_SCHEMA))
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.try_divide("log10_score", "n_words"))
    )


def _build_word_blocks(documents: DataFrame, config: PartitionConfig) -> DataFrame:
    """Batch documents into blocks, dictionary-encoding the words against a per-block vocabulary of word hashes."""

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, config.block_bytes):
            tokenized = (text.as_py().lower().split() for text in batch["data"])
            word_lists = pa.array(tokenized, pa.list_(pa.binary()), size=len(batch))
            words = word_lists.flatten().dictionary_encode()
            byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(batch["doc_id"]),
                    "lengths": _to_single_list_array(word_lists.value_lengths()),
                    "n_words": [len(words)],
                    "vocabulary": [
                        b"".join(
                            map(xxhash.xxh3_64_digest, words.dictionary.to_pylist())
                        )
                    ],
                    "words": [zstandard.compress(byte_planes.tobytes(), 1)],
                }
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return texts.mapInArrow(encode_words, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _hash_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield a mask of the words that end a complete n-gram, and the n-gram hash at each word."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["words"][0].as_buffer()), np.uint8
    ).reshape(4, -1)
    indices = np.column_stack(byte_planes).view(np.int32).ravel()
    ngrams = word_hashes = np.frombuffer(
        block["vocabulary"][0].as_py(), np.uint64
    ).take(indices)
    lengths = block["lengths"][0].values.to_numpy()
    is_complete = np.ones(len(word_hashes), bool)
    for length in range(1, order + 1):
        yield is_complete, ngrams
        if length < order:
            is_complete = is_complete.copy()
            is_complete[
                (lengths.cumsum() - lengths)[lengths >= length] + length - 1
            ] = False
            context = np.roll(ngrams, 1) * _HASH_MULTIPLIER
            ngrams = (context ^ context >> 29) + word_hashes


def _explode_ngrams(
    batches: Iterable[pa.RecordBatch],
    order: int,
    n_partitions: int,
    wave: range,
    with_counts: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's sorted, distinct n-grams in ``wave``, range-partitioned by hash, with optional counts."""
    width = 2**63 // n_partitions + 1
    min_hash, max_hash = (
        np.uint64(min(2 * width * bound - offset, 2**64 - 1))
        for bound, offset in ((wave.start, 0), (wave.stop, 1))
    )
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        wave_ngrams = [
            ngrams.compress(is_complete & (min_hash <= ngrams) & (ngrams <= max_hash))
            for is_complete, ngrams in _hash_ngrams(block, order)
        ]
        ngrams, counts = np.unique(np.concatenate(wave_ngrams), return_counts=True)
        partitions = ((ngrams >> 1) // np.uint64(width)).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(partitions)), len(ngrams))
        columns = {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "partition": partitions[offsets[:-1]],
            "grams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
        }
        if with_counts:
            columns["counts"] = pa.ListArray.from_arrays(
                offsets, counts.astype(np.int32)
            )
        yield pa.record_batch(columns)


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Sum the counts per n-gram and drop totals below ``min_count``, returning one row per partition."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        entries = pa.table(
            {
                "gram": pc.list_flatten(rows["grams"]),
                "count": pc.list_flatten(rows["counts"]),
            }
        )
        totals = entries.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
        ngrams, counts = (
            _to_single_list_array(totals[name].combine_chunks())
            for name in ("gram", "count_sum")
        )
        return pa.table(
            {"partition": rows["partition"][:1], "grams": ngrams, "counts": counts}
        )

    return (
        exploded.drop("block")
        .groupBy("partition")
        .applyInArrow(sum_counts, _COUNTS_SCHEMA)
    )


def _stage_joined_counts(
    exploded: DataFrame, counts: DataFrame, path: str
) -> DataFrame:
    """Join one wave's n-grams to its count table, stage the result at ``path``, then delete the count table."""
    with scratch_folder(exploded.sparkSession, "counts") as scratch_dir:
        grouped_counts = stage_table(counts, f"{scratch_dir}/table").groupBy(
            "partition"
        )
        return stage_table(
            exploded.groupBy("partition")
            .cogroup(grouped_counts)
            .applyInArrow(_join_partition, _JOINED_SCHEMA),
            path,
        )


def _join_partition(exploded: pa.Table, counts: pa.Table) -> pa.Table:
    """Left hash join one partition, replacing each n-gram with its count (zero if unmatched) and preserving order."""
    ngrams = exploded["grams"].combine_chunks()
    match_indices = pc.index_in(
        ngrams.values, value_set=pc.list_flatten(counts["grams"]).combine_chunks()
    )
    ngram_counts = (
        pc.list_flatten(counts["counts"])
        .combine_chunks()
        .take(match_indices)
        .fill_null(0)
    )
    return exploded.drop_columns("grams").append_column(
        "counts", pa.ListArray.from_arrays(ngrams.offsets, ngram_counts)
    )


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy().astype(np.int64)
    doc_indices, positions = expand_counts(lengths)
    counts = _get_counts_by_word(
        block, joined, order, doc_indices if leave_one_out else None
    )

    context_counts = np.maximum(n_corpus_words - lengths * leave_one_out, 1)[
        doc_indices
    ]
    ratios = 1 / context_counts
    match_lengths = np.zeros(len(positions), np.int64)
    for length, ngram_counts in enumerate(counts, start=1):
        is_known = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=ratios, where=is_known)
        match_lengths[is_known] = length
        context_counts = np.roll(ngram_counts, 1)
    log_scores = np.log10(ratios) + (
        np.minimum(positions + 1, order) - match_lengths
    ) * math.log10(backoff)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_unseen": np.bincount(
                doc_indices[match_lengths == 0], minlength=len(lengths)
            ),
            "log10_score": np.bincount(doc_indices, log_scores, len(lengths)).astype(
                float
            ),
        }
    )


def _get_counts_by_word(
    block: pa.Table, joined: pa.Table, order: int, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the n-gram count for each length and end word, excluding the word's own document if ``doc_indices`` is given.

    Once sorted by partition, the joined counts align with the block's sorted, distinct n-grams.
    """
    is_complete, ngrams = map(np.stack, zip(*_hash_ngrams(block, order)))
    flat_indices = np.flatnonzero(is_complete)
    flat_indices = flat_indices.take(ngrams.take(flat_indices).argsort(kind="stable"))
    is_new_ngram = run_start_mask(ngrams.take(flat_indices))
    ngram_counts = (
        pc.list_flatten(joined.sort_by("partition")["counts"])
        .to_numpy()
        .take(is_new_ngram.cumsum() - 1)
    )
    if doc_indices is not None:
        run_starts = np.flatnonzero(
            is_new_ngram | run_start_mask(doc_indices.take(flat_indices, mode="wrap"))
        )
        in_doc_counts = np.diff(run_starts, append=len(flat_indices))
        ngram_counts -= in_doc_counts.repeat(in_doc_counts)
    counts = np.zeros(ngrams.shape, np.int64)
    counts.put(flat_indices, ngram_counts)
    return counts


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
