"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Two fingerprints within Hamming distance ``r`` agree on at least one of any ``r + 1`` disjoint sets of bits, so only
fingerprints that share a bucket need to be compared. Oversized buckets are split recursively on their remaining
unmasked bits. Splitting never misses a matching pair, and terminates because the fingerprints are distinct.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.arrays import split_ranges_by_size, sizes_to_offsets, expand_counts
from sensorlens.llm.columns import (
    DOCUMENT_KEY,
    bind,
    document_key,
    stash_columns,
    text_bytes,
    restore_columns,
)
from sensorlens.llm.components import compute_component_minima, union_labels
from sensorlens.llm.staging import stage_checkpoint
from sensorlens.operators.skew import join_lookup

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_BUCKET_SIZE = 8192

_WHITESPACE_PATTERN = re.compile(rb"\s")
_PASSAGE_BYTES = 2**18
_BLOCKS_PER_BATCH = 2**14
_PLANES_PER_CHECK = 8
_ALL_LANES_MASK = np.uint64(2**FINGERPRINT_BITS - 1)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, duplicates
    included, after lowercasing A-Z. A text shorter than ``shingle_words`` is a single shingle. A null or blank text
    has fingerprint zero and is matched like any other. Fingerprints are linked if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest ID in the connected component, and is null only if all its
    IDs are null. ``max_bucket`` limits the size of each comparison bucket and does not affect the result.
    """
    groups = _with_group_representatives(
        documents, shingle_words, max_distance, max_bucket
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, dropping exact duplicates of it too."""
    groups = _with_group_representatives(
        documents, shingle_words, max_distance, max_bucket
    )
    representatives = groups.select("leader.doc_order", "leader.text_hash").distinct()
    deduplicated_df = stash_columns(documents, *document_key()).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return restore_columns(
        deduplicated_df.join(representatives, list(DOCUMENT_KEY), "semi")
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "Need shingle_words >= 1 and 1 <= 2 ** max_distance <= max_bucket"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint = F.arrow_udf(compute_fingerprints, "long")(text_bytes()).alias(
        "fingerprint"
    )
    fingerprinted_df = stage_checkpoint(
        documents.select("doc_id", *document_key(), fingerprint)
    )
    first_document = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("value")
    nodes = stage_checkpoint(
        fingerprinted_df.groupBy(F.col("fingerprint").alias("node")).agg(first_document)
    )
    buckets = _build_candidate_buckets(nodes.select("node"), max_distance, max_bucket)
    edges = buckets.mapInArrow(
        partial(_link_buckets, radius=max_distance), "node long, other long"
    )
    representatives = nodes.join(compute_component_minima(nodes, edges), "node", "left")
    representatives = representatives.select(
        F.col("node").alias("fingerprint"), F.coalesce("least", "value").alias("leader")
    )
    return join_lookup(fingerprinted_df, representatives, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = b"".join(
            [xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk of text at a time. On bytes, ``lower`` and ``split`` handle only ASCII."""
    start, n_words, overlap = 0, 0, []
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _PASSAGE_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        words = overlap + text[start:end].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        start = end
        n_words = n_words + len(words) - len(overlap)
        overlap = words[max(len(words) - size + 1, 0) :]
    if 0 < n_words < size:
        yield [b" ".join(overlap)]


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket`` fingerprints, such that every pair within ``radius`` shares a bucket."""
    oversized_df = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    finished_dfs = []
    while not (finished_dfs and oversized_df.isEmpty()):
        members = oversized_df.select(
            "node", F.explode(_refine_masks(F.col("mask"), radius + 1)).alias("mask")
        )
        members = members.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))
        bucket_sizes = (
            members.groupBy("mask", "bucket").count().filter(F.col("count") > 1)
        )
        members_with_sizes = stage_checkpoint(
            join_lookup(members, bucket_sizes, ["mask", "bucket"])
        )
        finished_dfs.append(members_with_sizes.filter(F.col("count") <= max_bucket))
        oversized_df = members_with_sizes.filter(F.col("count") > max_bucket)
    bucket_dfs = [
        df.groupBy("mask", "bucket").agg(F.collect_list("node").alias("members"))
        for df in finished_dfs
    ]
    return reduce(DataFrame.union, bucket_dfs).select("members")


def _refine_masks(mask: Column, n_bands: int) -> Column:
    """Split the unmasked bits round-robin into ``n_bands`` bands and return ``mask`` extended by each band."""
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS))
    )

    def extend_mask(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % n_bands == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    unmasked_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return bind(
        unmasked_bits,
        lambda bits: F.array(*(extend_mask(bits, band) for band in range(n_bands))),
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within ``radius``, emitting at most one edge per member."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in split_ranges_by_size(sizes, _BLOCKS_PER_BATCH):
            members = batch["members"][start:stop].flatten().to_numpy()
            bucket_ends = sizes_to_offsets(sizes[start:stop])[1:].repeat(
                sizes[start:stop]
            )
            labels = np.arange(len(members))
            for left, right in find_close_pairs(
                members.view(np.uint64), bucket_ends, radius
            ):
                union_labels(labels, left, right)
            has_parent = labels != np.arange(len(members))
            yield pa.record_batch(
                {"node": members[has_parent], "other": members[labels[has_parent]]}
            )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs i < j < ``ends[i]`` of fingerprints within Hamming distance ``radius``.

    Fingerprints are bit-sliced in blocks of 64: the word ``planes[bit, block]`` holds one bit of each fingerprint
    in the block, one per lane. Each bitwise step therefore updates 64 distances at once.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view(np.uint64)
    first_blocks = np.arange(1, len(fingerprints) + 1) // FINGERPRINT_BITS
    n_blocks = (ends - 1) // FINGERPRINT_BITS - first_blocks + 1
    for start, stop in split_ranges_by_size(n_blocks, _BLOCKS_PER_BATCH):
        queries, block_offsets = expand_counts(n_blocks[start:stop])
        queries += start
        blocks = first_blocks[queries] + block_offsets
        after_query = _ALL_LANES_MASK << np.maximum(
            queries + 1 - blocks * FINGERPRINT_BITS, 0
        ).astype(np.uint64)
        before_end = _ALL_LANES_MASK >> np.maximum(
            (blocks + 1) * FINGERPRINT_BITS - ends[queries], 0
        ).astype(np.uint64)
        match_indices, lanes = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, after_query & before_end, radius
        )
        hits, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield queries[match_indices[hits]], blocks[
            match_indices[hits]
        ] * FINGERPRINT_BITS + lane_indices


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs that have any of ``lanes`` within ``radius``.

    Distances are accumulated in bit-sliced counters, one word per binary digit, initialized to overflow as soon as
    the distance exceeds the radius. Planes are added two at a time with a carry-save adder.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    digits = [
        np.full(
            len(queries), _ALL_LANES_MASK * np.uint64(initial_count >> position & 1)
        )
        for position in range(n_digits)
    ]
    active_indices = np.arange(len(queries))
    for bit in range(0, FINGERPRINT_BITS, 2):
        first_diff, second_diff = (
            planes[plane].take(blocks) ^ (queries >> plane & 1) * _ALL_LANES_MASK
            for plane in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        digits[0], carry = (
            digits[0] ^ partial_sum,
            first_diff & second_diff | digits[0] & partial_sum,
        )
        for position in range(1, n_digits):
            digits[position], carry = digits[position] ^ carry, digits[position] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            # Prune blocks whose lanes have all overflowed.
            remaining = np.flatnonzero(lanes)
            active_indices, queries, blocks, lanes, *digits = (
                array[remaining]
                for array in (active_indices, queries, blocks, lanes, *digits)
            )
            if not len(active_indices):
                break
    return active_indices, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
