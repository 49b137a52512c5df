"""Removal of repeated passages by content-defined chunks.

A gear hash of the last 16 bytes decides where chunks end. An insertion therefore moves only the boundaries next
to it, and a passage is cut in the same way wherever it stands. Compared with ``suffix_dedup`` this shuffles
digests instead of text, and leaves about one chunk at either end of a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.arrays import (
    BYTE_HASH_TABLE,
    split_batches_by_size,
    flatten_bytes,
    sizes_to_offsets,
    rolling_hashes,
    expand_counts,
)
from sensorlens.llm.columns import DOCUMENT_KEY, document_key, stash_columns, text_bytes
from sensorlens.llm.spans import (
    remove_spans,
    span,
    collect_spans_by_document,
    subtract_spans,
)
from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.workspace import scratch_folder

_GEAR_TABLE = BYTE_HASH_TABLE.astype(np.uint16)
_GEAR_BITS = 16
_MAX_CHARACTER_BYTES = 4
_BATCH_BYTES = 2**20
_CHUNKS_SCHEMA = "doc_order long, text_hash long, start int, end int, digest_high long, digest_low long"


@dataclass(frozen=True)
class ChunkingConfig:
    """Where chunks end. The defaults give about 30 bytes on average.

    A position is a candidate if the top ``mask_bits`` of the hash are zero. It is a boundary if no other candidate
    lies within ``min_bytes`` before it, which unlike counting from the last boundary needs no earlier history.
    A candidate inside a UTF-8 character is first moved back to its start, so all scripts get chunks of like size.

    A stretch of over ``max_bytes`` without a boundary is cut where its hash is lowest, until no part is that long.
    Periodic text, which often has no boundary, thus falls into equal chunks whatever stands around it. Keep
    ``max_bytes`` below the shortest run to be removed, or such a run can hide in one chunk with other text.
    """

    mask_bits: int = 4
    min_bytes: int = 12
    max_bytes: int = 64

    def __post_init__(self):
        if not (
            0 < self.mask_bits <= _GEAR_BITS and 0 < self.min_bytes <= self.max_bytes
        ):
            raise ValueError(
                f"Need 0 < mask_bits <= {_GEAR_BITS} and 0 < min_bytes <= max_bytes"
            )


def split_into_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """One row per chunk: its document's key, its byte span and the two halves of its 128-bit digest."""
    return documents.select(*document_key(), text_bytes()).mapInArrow(
        partial(_chunk_batches, chunking=chunking), _CHUNKS_SCHEMA
    )


def remove_repeated_chunks(
    documents: DataFrame,
    min_run: int = 100,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Remove each run of at least ``min_run`` bytes whose chunks all occurred before.

    Before means in an earlier document, or further left in the same one. Shorter runs are common phrases and stay.
    Returns every row with the columns of ``spans.cut_out``. Null, empty and short texts lose nothing. Rows equal
    in ID and text are one document, and all get its result.
    """
    # Only the earliest place of each digest is needed, so a very common chunk leaves each task once.
    earliest = (
        split_into_chunks(documents, chunking)
        .groupBy("digest_high", "digest_low")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "start", "end")).alias("place"))
        .select("place.*")
    )

    def long_enough(runs: Column) -> Column:
        return F.filter(runs, lambda run: run["end"] - run["start"] >= min_run)

    # Only the long gaps between originals are stored. The last is open-ended until it meets its text.
    everything = F.array(span(F.lit(0), F.lit(2**31 - 1)))
    gaps = long_enough(subtract_spans(everything, F.col("originals"))).alias("gaps")
    with scratch_folder(documents.sparkSession, "chunks") as folder:
        # The table lets the shuffle by digest go before the one by document begins.
        originals = stage_table(earliest, f"{folder}/originals")
        stored = stage_checkpoint(
            collect_spans_by_document(originals, "originals").select(
                *DOCUMENT_KEY, gaps
            )
        )
    rows = stash_columns(documents, *document_key(), text_bytes()).withColumn(
        "n_bytes", F.octet_length("data")
    )
    runs = F.transform(
        F.coalesce("gaps", everything),
        lambda gap: span(gap["start"], F.least(gap["end"], "n_bytes")),
    )
    return remove_spans(
        rows.join(stored, list(DOCUMENT_KEY), "left"), long_enough(runs)
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        cuts = _find_cut_points(data, offsets, chunking)
        starts, ends = cuts[:-1], cuts[1:]
        rows = offsets.searchsorted(starts, "right") - 1
        text = data.tobytes()
        chunks = (text[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
        high, low = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), "<i8")
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                "start": (starts - offsets[rows]).astype(np.int32),
                "end": (ends - offsets[rows]).astype(np.int32),
                "digest_high": high,
                "digest_low": low,
            }
        )


def _find_cut_points(
    data: np.ndarray, offsets: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Where the chunks of texts that lie end to end start and end. No text's cuts depend on its neighbours."""
    hashes = rolling_hashes(data[:-1], _GEAR_TABLE, base=2, width=_GEAR_BITS)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[offsets] = is_cut[_find_boundaries(data, offsets, hashes, chunking)] = True
    # Places inside a character, or too early in their text to have a hash, come last.
    ranks = np.full(len(data), 2**_GEAR_BITS, np.int32)
    ranks[_GEAR_BITS:] = hashes
    texts, steps = expand_counts(np.minimum(np.diff(offsets), _GEAR_BITS))
    ranks[offsets[texts] + steps] = 2**_GEAR_BITS
    ranks[_is_utf8_continuation(data)] = 2**_GEAR_BITS + 1
    while True:
        cuts = np.flatnonzero(is_cut)
        too_long = np.flatnonzero(np.diff(cuts) > chunking.max_bytes)
        if not len(too_long):
            return cuts
        is_cut[
            _find_min_rank_positions(
                ranks, cuts[too_long], cuts[too_long + 1], chunking
            )
        ] = True


def _find_min_rank_positions(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """The places of the lowest rank in each stretch.

    Tiny chunks would match by chance, so the ends of a stretch are spared and short periods go several to a chunk.
    """
    margin = min(chunking.min_bytes, (chunking.max_bytes + 1) // 2)
    sizes = ends - starts - 2 * margin + 1
    owners, steps = expand_counts(sizes)
    places = starts[owners] + margin + steps
    values = ranks[places]
    is_lowest = (
        values == np.minimum.reduceat(values, sizes_to_offsets(sizes)[:-1])[owners]
    )
    places = places[is_lowest]
    _, numbers = expand_counts(np.bincount(owners[is_lowest]))
    periods_per_chunk = -(-chunking.min_bytes // np.diff(places, prepend=0))
    return places[numbers % periods_per_chunk == 0]


def _find_boundaries(
    data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """The candidates inside the texts that lie far enough behind the one before."""
    candidates = (
        np.flatnonzero(hashes < 2 ** (_GEAR_BITS - chunking.mask_bits)) + _GEAR_BITS
    )
    text_starts = offsets[offsets.searchsorted(candidates, "right") - 1]
    own = candidates - text_starts >= _GEAR_BITS
    candidates = candidates[own]
    text_starts = text_starts[own]
    for _ in range(_MAX_CHARACTER_BYTES - 1):
        candidates -= _is_utf8_continuation(data[candidates])
    previous = np.maximum(np.append(0, candidates)[:-1], text_starts)
    return candidates[candidates - previous >= chunking.min_bytes]


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
