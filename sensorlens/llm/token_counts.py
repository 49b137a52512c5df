"""Exact token counting, with long documents split into overlapping chunks and tokenized in parallel.

Tokens at the edges of a chunk may differ from those of the full text. Adjacent chunks are therefore merged at a
stable token boundary that both found in their overlap: the left chunk is correct up to that boundary, and the right
chunk matches the full-text tokenization from there on. If they share no boundary, the document is retried with a
larger overlap, in the worst case as a single chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.arrays import split_batches_by_size
from sensorlens.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    stash_columns,
    text_bytes,
    restore_columns,
)
from sensorlens.llm.encoders import Encoder, load_encoder
from sensorlens.llm.staging import stage_checkpoint

_OVERLAP_GROWTH_FACTOR = 8
_BATCH_BYTES = 2**21
_CHUNKS_SCHEMA = "doc_order long, text_hash long, start long, data binary"
_ENCODED_SCHEMA = "doc_order long, text_hash long, start long, n_tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks the text was encoded in) to every row.

    The tokenizer is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``. Counts cover the full
    text, without truncation, padding or added special tokens. Special-token strings within a text follow the
    library's default handling. Null and empty texts have zero tokens, and duplicate rows each get the count.
    ``chunk_chars`` and ``overlap`` are measured in characters and do not affect the token counts.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("Need 0 < overlap <= chunk_chars")
    encoder = load_encoder(tokenizer_path)

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encoder().count(text.as_py().decode(errors="replace")) for text in texts],
            pa.int64(),
        )

    keyed_df = stash_columns(documents, *document_key(), text_bytes()).withColumn(
        "n_bytes", F.octet_length("data").cast("long")
    )
    short_docs = keyed_df.filter(F.col("n_bytes") <= chunk_chars)
    long_docs = keyed_df.filter(F.col("n_bytes") > chunk_chars)
    short_counts = short_docs.withColumns(
        {"n_tokens": F.arrow_udf(count_unchunked, "long")("data"), "n_chunks": F.lit(1)}
    )
    long_counts = _count_tokens_in_chunks(
        long_docs.select(*DOCUMENT_KEY, "data"), encoder, chunk_chars, overlap
    )
    output_cols = ("n_bytes", "n_tokens", "n_chunks")
    return restore_columns(short_counts, *output_cols).union(
        restore_columns(long_docs.join(long_counts, list(DOCUMENT_KEY)), *output_cols)
    )


def _count_tokens_in_chunks(
    texts: DataFrame, encoder: Callable[[], Encoder], chunk_chars: int, overlap: int
) -> DataFrame:
    pending, aligned_counts = texts, []
    while True:
        stride = max(chunk_chars, overlap)
        chunks = pending.mapInArrow(
            partial(_split_into_chunks, stride=stride, overlap=overlap), _CHUNKS_SCHEMA
        ).distinct()
        counts = stage_checkpoint(
            _merge_chunk_counts(
                chunks.mapInArrow(
                    partial(_encode_chunks, encoder=encoder, overlap=overlap),
                    _ENCODED_SCHEMA,
                )
            )
        )
        aligned_counts.append(counts.filter("aligned").drop("aligned"))
        unaligned_keys = counts.filter(~F.col("aligned")).select(*DOCUMENT_KEY)
        if unaligned_keys.isEmpty():
            return reduce(DataFrame.union, aligned_counts)
        pending = texts.join(unaligned_keys, list(DOCUMENT_KEY), "semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunks' token counts per document, subtracting the tokens that are double-counted in each overlap."""
    left_tail = F.col("left_tail")
    head = F.col("head")
    shared_boundary = F.col("seam")
    return (
        chunks.withColumn(
            "left_tail",
            F.lag("tail").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("start")),
        )
        .withColumn(
            "seam",
            F.array_min(F.array_intersect(F.map_keys(left_tail), F.map_keys(head))),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(
                F.col("n_tokens")
                - F.coalesce(
                    left_tail[shared_boundary] + head[shared_boundary], F.lit(0)
                )
            ).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.bool_and((F.col("start") == 0) | shared_boundary.isNotNull()).alias(
                "aligned"
            ),
        )
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        texts = [text.decode(errors="replace") for text in batch["data"].to_pylist()]
        chunks = [
            (row_index, start, text[start : start + stride + overlap].encode())
            for row_index, text in enumerate(texts)
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        row_indices, starts, contents = map(pa.array, zip(*chunks))
        yield batch.select(DOCUMENT_KEY).take(row_indices).append_column(
            "start", starts
        ).append_column("data", contents)


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Callable[[], Encoder], overlap: int
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's tokens and record the stable token boundaries in its overlaps.

    ``head`` maps the document offset of each boundary in the leading overlap to the number of tokens before it.
    ``tail`` maps that of each boundary in the trailing overlap to the number of tokens after it.
    """
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        counts, heads, tails = [], [], []
        for start, data in zip(batch["start"].to_pylist(), batch["data"].to_pylist()):
            text = data.decode()
            n_tokens, boundaries = encoder().encode_chunk(text)
            counts.append(n_tokens)
            heads.append(
                {
                    start + offset: n_before
                    for offset, n_before in boundaries
                    if offset < overlap
                }
            )
            tails.append(
                {
                    start + offset: n_tokens - n_before
                    for offset, n_before in boundaries
                    if offset >= len(text) - overlap
                }
            )
        yield (
            batch.drop_columns("data")
            .append_column("n_tokens", pa.array(counts, pa.int64()))
            .append_column("head", pa.array(heads, boundary_map_type))
            .append_column("tail", pa.array(tails, boundary_map_type))
        )
