"""Exact substring deduplication using one suffix array per shard.

Identical substrings must land in the same shard. Each *window* of ``min_length`` bytes is therefore keyed by an
*anchor* (a minimizer): the minimum hash of its short substrings, which depends only on the window's bytes. Adjacent
windows usually share an anchor and are shuffled to its shard as a single *piece* of text. A piece whose anchor is
unique in the corpus cannot contain a duplicate and is filtered out before the text is shuffled.

Each shard first deduplicates identical pieces, keeping the earliest, and then sorts the suffixes of all pieces that
still share an anchor. Identical windows form a run of suffixes with a common prefix of ``min_length`` bytes. The
earliest window in each run is the first occurrence, and every other candidate window is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.arrays import (
    BYTE_HASH_TABLE,
    split_batches_by_size,
    run_start_mask,
    flatten_bytes,
    rolling_hashes,
    expand_counts,
    split_intervals,
)
from sensorlens.llm.columns import DOCUMENT_KEY, document_key, stash_columns, text_bytes
from sensorlens.llm.induced_sorting import iter_suffixes_descending
from sensorlens.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    extend_and_merge_spans,
    span,
    collect_spans_by_document,
    subtract_spans,
)
from sensorlens.llm.spilling import MemoryBudget, create_spill_file
from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.operators.skew import compute_task_count
from sensorlens.workspace import scratch_folder

# ``[start, end)`` is the range of start offsets of a run of consecutive windows.
_WINDOWS_SCHEMA = "doc_order long, text_hash long, start int, end int"
_PIECES_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor long, occurrences int"
_LOCATION_COLUMNS = (*DOCUMENT_KEY, "start", "end")

_HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENT_BYTES = 2**16
_BATCH_BYTES = 2**20
_MAX_PIECE_WINDOWS = 128


def remove_repeats(
    documents: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 24 * 2**20,
    memory_bytes: int = 96 * 2**20,
    max_anchor_pieces: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    "Earlier" means in an earlier document, or at a lower offset in the same one. Occurrences may overlap, never span
    documents, and are matched against the original input. Returns every row with the columns added by
    ``spans.remove_spans``. Nothing is removed from null, empty or short texts. Rows with the same ID and text are
    treated as one document and all get the same result.

    The remaining arguments only affect performance. Each shard receives about ``shard_bytes`` before pieces are
    deduplicated, and its queues spill to disk above ``memory_bytes``. An anchor with more than ``max_anchor_pieces``
    pieces is treated as skewed, and its windows are distributed individually across all shards.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    spark = documents.sparkSession
    texts = documents.select(*document_key(), text_bytes())
    with scratch_folder(spark, "repeats") as scratch_dir:
        candidates = stage_table(
            _find_candidate_pieces(texts, min_length, max_anchor_pieces),
            f"{scratch_dir}/candidates",
        )
        candidate_texts = texts.join(candidates, list(DOCUMENT_KEY))
        extracted = candidate_texts.mapInArrow(
            partial(_extract_pieces, length=min_length),
            f"{_PIECES_SCHEMA}, crowded boolean, data binary",
        )
        pieces = stage_table(extracted, f"{scratch_dir}/pieces")
        n_shards = compute_task_count(
            spark, pieces.count() * min_length * 4 // 3, shard_bytes
        )
        first_occurrences = (
            _deduplicate_pieces(
                _split_skewed_anchors(pieces, min_length).repartition(
                    n_shards, "anchor"
                )
            )
            .withColumn(
                "contested", F.sum("occurrences").over(Window.partitionBy("anchor")) > 1
            )
            .sortWithinPartitions(*_LOCATION_COLUMNS)
            .select(*_LOCATION_COLUMNS, "contested", "data")
            .mapInArrow(
                partial(
                    _find_first_occurrence_windows,
                    length=min_length,
                    budget=MemoryBudget(memory_bytes),
                ),
                _WINDOWS_SCHEMA,
            )
        )
        candidate_spans = F.transform(
            "pieces", lambda piece: span(piece["start"], piece["end"])
        )
        duplicate_spans = extend_and_merge_spans(
            subtract_spans(F.col("sent"), F.col("originals")), min_length - 1
        )
        duplicates = stage_checkpoint(
            candidates.select(*DOCUMENT_KEY, candidate_spans.alias("sent"))
            .join(
                collect_spans_by_document(first_occurrences, "originals"),
                list(DOCUMENT_KEY),
                "left",
            )
            .select(*DOCUMENT_KEY, duplicate_spans.alias("repeats"))
        )
    keyed_df = stash_columns(documents, *document_key(), text_bytes())
    joined_df = keyed_df.join(duplicates, list(DOCUMENT_KEY), "left")
    return remove_spans(joined_df, F.coalesce("repeats", F.array().cast(SPANS_TYPE)))


def _find_candidate_pieces(
    texts: DataFrame, length: int, max_anchor_pieces: int
) -> DataFrame:
    """Collect, per document, the pieces whose anchor occurs more than once in the corpus."""
    pieces = texts.mapInArrow(
        partial(_split_into_anchor_pieces, length=length), _PIECES_SCHEMA
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("anchor", (F.col("occurrences") > max_anchor_pieces).alias("crowded"))
    )
    return (
        pieces.join(repeated_anchors.hint("merge"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(
                F.struct("start", "end", "anchor", "occurrences", "crowded")
            ).alias("pieces")
        )
    )


def _split_skewed_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """Deduplicate the pieces of skewed anchors before the shuffle, and re-key each of their windows by its own hash."""
    single_windows = (
        _deduplicate_pieces(pieces.filter("crowded"))
        .select(
            *DOCUMENT_KEY,
            "data",
            F.posexplode(F.sequence("start", F.col("end") - 1)).alias("skip", "start"),
        )
        .withColumns(
            {
                "end": F.col("start") + 1,
                "data": F.substring("data", F.col("skip") + 1, length),
            }
        )
        .withColumns({"anchor": F.xxhash64("data"), "occurrences": F.lit(1)})
    )
    return (
        pieces.filter(~F.col("crowded"))
        .drop("crowded")
        .unionByName(_deduplicate_pieces(single_windows))
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest of each group of identical pieces, since only it can contain a first occurrence."""
    earliest = F.min(F.struct(*_LOCATION_COLUMNS, "occurrences")).alias("earliest")
    return (
        pieces.groupBy("anchor", "data")
        .agg(earliest)
        .select("anchor", "data", "earliest.*")
    )


def _split_into_anchor_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into pieces. ``occurrences`` is 2 if the anchor repeats within the piece, else 1."""
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < length:
            continue
        run_starts, anchors, anchor_repeats = _find_anchor_runs(data, length)
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([run_starts, offsets[:-1], window_ends]), kind="stable"
        )
        in_bounds = (
            boundaries[:-1]
            < window_ends[offsets[:-1].searchsorted(boundaries[:-1], "right") - 1]
        )
        starts, ends = split_intervals(
            boundaries[:-1][in_bounds], boundaries[1:][in_bounds], _MAX_PIECE_WINDOWS
        )
        row_indices = offsets.searchsorted(starts, "right") - 1
        anchor_repeats[starts] = False
        has_repeated_anchor = np.logical_or.reduceat(
            anchor_repeats, np.column_stack([starts, ends]).ravel()
        )[::2]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
                "anchor": anchors[run_starts.searchsorted(starts, "right") - 1].view(
                    np.int64
                ),
                "occurrences": has_repeated_anchor.astype(np.int32) + 1,
            }
        )


def _find_anchor_runs(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's start offset, each run's anchor, and a mask of the windows whose anchor equals the hash that
    just slid out of the window, meaning that the anchor occurs more than once.
    """
    ngram_size = 2 ** (max(length // 3, 1).bit_length() - 1)
    ngrams_per_window = length - ngram_size + 1
    anchor_repeats = np.zeros(len(data) + 1, bool)
    starts, anchors = [], []
    for segment_start in range(0, len(data) - length + 1, _SEGMENT_BYTES):
        hashes = rolling_hashes(
            data[segment_start : segment_start + _SEGMENT_BYTES + length],
            BYTE_HASH_TABLE,
            _HASH_BASE,
            ngram_size,
        )
        min_hashes, n_covered = hashes, 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_run_start = run_start_mask(min_hashes)
        # Segments overlap: a segment's first window is also the last window of the previous one.
        is_run_start[0] = segment_start == 0
        anchor_repeats[segment_start + 1 : segment_start + len(min_hashes)] = (
            hashes[: len(min_hashes) - 1] == min_hashes[1:]
        )
        starts.append(np.flatnonzero(is_run_start) + segment_start)
        anchors.append(min_hashes[starts[-1] - segment_start])
    return np.concatenate(starts), np.concatenate(anchors), anchor_repeats


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        row_indices, _ = expand_counts(batch["pieces"].value_lengths().to_numpy())
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        starts = offsets[row_indices] + pieces["start"].to_numpy()
        ends = offsets[row_indices] + pieces["end"].to_numpy() + length - 1
        text = data.tobytes()
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                **dict(zip(pieces.column_names, pieces.columns)),
                "data": pa.array(
                    [
                        text[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
            }
        )


def _find_first_occurrence_windows(
    batches: Iterable[pa.RecordBatch], length: int, budget: MemoryBudget
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences within a shard. Pieces must be sorted in corpus order."""
    with create_spill_file() as text_file, create_spill_file() as location_file:
        for batch in batches:
            yield batch.select(_LOCATION_COLUMNS).filter(pc.invert(batch["contested"]))
            shared_anchor_pieces = batch.filter(batch["contested"])
            text_file.write(flatten_bytes(shared_anchor_pieces["data"])[0])
            location_file.write(
                np.column_stack(
                    [
                        shared_anchor_pieces[name].to_numpy()
                        for name in _LOCATION_COLUMNS
                    ]
                ).tobytes()
            )
        if not text_file.tell():
            return
        text_file.write(bytes(length))
        padded_text = np.asarray(np.memmap(text_file, np.uint8, "r"))
        locations = np.asarray(np.memmap(location_file, np.int64, "r")).reshape(
            -1, len(_LOCATION_COLUMNS)
        )

    is_window_start = budget.array(padded_text.shape, bool)
    for _, _, _, positions in _iter_window_blocks(locations, length, budget):
        is_window_start[positions] = True
    is_first_occurrence = _mark_first_occurrences(
        padded_text, is_window_start, length, budget
    )
    for block, piece_indices, window_offsets, positions in _iter_window_blocks(
        locations, length, budget
    ):
        is_first = is_first_occurrence[positions]
        boundaries = np.flatnonzero(run_start_mask(is_first) | (window_offsets == 0))
        run_starts = boundaries[is_first[boundaries]]
        run_lengths = np.diff(boundaries, append=len(is_first))[is_first[boundaries]]
        doc_order, text_hash, piece_start, _ = block[piece_indices[run_starts]].T
        start = piece_start + window_offsets[run_starts]
        yield pa.record_batch(
            [
                doc_order,
                text_hash,
                start.astype(np.int32),
                (start + run_lengths).astype(np.int32),
            ],
            _LOCATION_COLUMNS,
        )


def _iter_window_blocks(
    locations: np.ndarray, length: int, budget: MemoryBudget
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of piece locations with each window's piece index, offset in the piece and position in the shard."""
    pieces_per_block = max(budget.block // 16, 1)
    shard_offset = 0
    for block_start in range(0, len(locations), pieces_per_block):
        block = locations[block_start : block_start + pieces_per_block]
        _, _, starts, ends = block.T
        piece_indices, window_offsets = expand_counts(ends - starts)
        positions = (
            shard_offset + np.arange(len(piece_indices)) + piece_indices * (length - 1)
        )
        shard_offset = positions[-1] + length
        yield block, piece_indices, window_offsets, positions


def _mark_first_occurrences(
    padded_text: np.ndarray,
    is_window_start: np.ndarray,
    length: int,
    budget: MemoryBudget,
) -> np.ndarray:
    """Mark the earliest window in each run of suffixes with a common prefix of at least ``length`` bytes."""
    is_first_occurrence = budget.array(padded_text.shape, bool)
    open_run_min = sentinel = len(padded_text) - 1
    for positions, lcp_lengths in iter_suffixes_descending(padded_text, length, budget):
        window_starts = np.append(
            open_run_min, np.where(is_window_start.take(positions), positions, sentinel)
        )
        earliest = np.minimum.reduceat(
            window_starts, np.flatnonzero(np.append(True, lcp_lengths < length))
        )
        is_first_occurrence[earliest[:-1]] = True
        open_run_min = earliest[-1]
    is_first_occurrence[open_run_min] = True
    return is_first_occurrence
