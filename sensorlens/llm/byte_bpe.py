"""Byte-level BPE with merging and decoding implemented as Spark higher-order functions.

The ranked merges are applied once per distinct repeated word in the corpus, and the results are broadcast as a
size-limited dictionary. Rare words are encoded inline with the same expression. No text is shuffled, and the token
order never has to be restored.

Encoding takes one pass per merge for a short word, and one pass per distinct merge for a long word. Words are
therefore first split at byte boundaries that no token can span (``seams``). For scripts without spaces, where nearly
every word is long and unique, this produces short, repeated substrings.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.columns import evaluate_once
from sensorlens.llm.arrays import split_batches_by_size, sizes_to_offsets
from sensorlens.llm.columns import bind, stash_columns, restore_columns, text_or_empty
from sensorlens.llm.staging import stage_checkpoint, stage_table
from sensorlens.llm.word_splitting import split_words
from sensorlens.operators.skew import compute_task_count
from sensorlens.workspace import scratch_folder

DICTIONARY_BYTES = 32 * 2**20

_MERGES_PER_BUCKET = 4
_SHORT_WORD_BYTES = 128
_BATCH_BYTES = 2**21
_FOLDS_PER_TASK = 100_000
_SEGMENTS_TYPE = "array<struct<ids: array<int>, rare_word: binary>>"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token ID.

    As in any trained vocabulary, every single byte is a token, and a merged token ranks after its constituents.
    """

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line, separated by a space."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    @cached_property
    def size(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def seams(self) -> np.ndarray:
        """A 256x256 mask of safe split points: byte pairs that occur in no token and so can never be merged."""
        adjacent_pairs = {pair for token in self.ranks for pair in pairwise(token)}
        return np.array(
            [
                [(left, right) not in adjacent_pairs for right in range(256)]
                for left in range(256)
            ]
        )

    def encode_word(self, word: Column, merges: Column | None = None) -> Column:
        """Encode a non-empty binary word as token IDs.

        ``merges`` is the column added by ``with_merges``. If omitted, the merge table is embedded as a literal.
        """
        byte_ids = _large_literal(
            [self.ranks[bytes([value])] for value in range(256)], "array<int>"
        )
        initial_ids = F.transform(
            F.split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: byte_ids[F.ascii(byte)],
        )
        if merges is None:
            merges = _large_literal(self._rank_maps, "array<map<string, int>>").cast(
                "array<map<long, int>>"
            )

        def apply_merges(ids: Column) -> Column:
            is_short = F.size(ids) <= _SHORT_WORD_BYTES
            return F.when(is_short, self._fold_short(ids, merges)).otherwise(
                self._fold_long(ids, merges)
            )

        return bind(initial_ids, apply_merges)

    def with_merges(self, df: DataFrame) -> DataFrame:
        """Add the merge table as a scalar subquery column, ``merges``, to be referenced once in the next projection.

        A literal is written out in every plan description that Spark retains, and is sent to each task as one object
        per element. When referenced only once, the subquery is inlined into its expression and never copied to a row.
        """
        buckets = [list(bucket.items()) for bucket in self._rank_maps]
        table = pa.table(
            {"merges": pa.array([buckets], pa.list_(pa.map_(pa.int64(), pa.int32())))}
        )
        return df.withColumn("merges", df.sparkSession.createDataFrame(table).scalar())

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to bytes. Null input returns null, and an unknown ID raises an error."""
        pieces_by_rank = {rank: piece for piece, rank in self.ranks.items()}
        return concatenate_pieces(
            ids, [pieces_by_rank.get(rank) for rank in range(self.size)]
        )

    def _fold_short(self, ids: Column, rank_maps: Column) -> Column:
        """Merge the leftmost lowest-ranked pair at each step, looking up only the two newly formed pairs.

        Each entry packs a token ID into its low 32 bits and the rank of its merge with the next token into its high
        32 bits, so the minimum entry is the next merge. The word is padded at both ends with an unmergeable sentinel.
        """
        sentinel = F.lit(self.size).cast("long")

        def pack_entry(token: Column, next_token: Column) -> Column:
            return F.shiftleft(
                F.coalesce(self._rank(token, next_token, rank_maps), sentinel), 32
            ).bitwiseOR(token)

        def unpack_token(entry: Column) -> Column:
            return entry.bitwiseAND(2**32 - 1)

        def merge_at(entries: Column, pos: Column) -> Column:
            merged = F.shiftright(entries[pos - 1], 32)
            new_entries = F.array(
                pack_entry(unpack_token(entries[pos - 2]), merged),
                pack_entry(merged, unpack_token(entries[pos + 1])),
            )
            return _concat_arrays(
                F.slice(entries, 1, pos - 2),
                new_entries,
                F.slice(entries, pos + 2, _SHORT_WORD_BYTES),
            )

        def merge_step(entries: Column, _: Column) -> Column:
            min_entry = F.array_min(entries)
            merged_entries = F.aggregate(
                F.array(F.array_position(entries, min_entry).cast("int")),
                entries,
                merge_at,
            )
            return F.when(min_entry < self.size << 32, merged_entries).otherwise(
                entries
            )

        def extract_ids(entries: Column) -> Column:
            return F.transform(
                F.slice(entries, 2, F.size(entries) - 2),
                lambda entry: unpack_token(entry).cast("int"),
            )

        padding = F.array(F.shiftleft(sentinel, 32) + sentinel)
        word_entries = F.transform(
            ids, lambda token, i: pack_entry(token.cast("long"), F.get(ids, i + 1))
        )
        return F.aggregate(
            ids, _concat_arrays(padding, word_entries, padding), merge_step, extract_ids
        )

    def _fold_long(self, ids: Column, rank_maps: Column) -> Column:
        """Apply one distinct merge per step, to all of its occurrences at once."""
        return F.aggregate(
            F.sequence(F.lit(1), F.least(F.size(ids), F.lit(self.size))),
            F.struct(ids.alias("ids"), F.lit(False).alias("done")),
            lambda state, _: F.when(state["done"], state).otherwise(
                self._merge_lowest(state["ids"], rank_maps)
            ),
            lambda state: state["ids"],
        )

    def _rank(self, left: Column, right: Column, rank_maps: Column) -> Column:
        """Look up the merge rank of a token pair, or null if it has none. ``left`` must be a long."""
        pair_key = left * (self.size + 1) + right
        return rank_maps[(pair_key % self._n_buckets).cast("int")][pair_key]

    def _merge_lowest(self, ids: Column, rank_maps: Column) -> Column:
        """Run one step of ``_fold_long``: merge every occurrence of the lowest-ranked pair, from left to right."""

        def merge_step(ranks: Column, min_rank: Column) -> Column:
            def merge_pairs(tags: Column) -> Column:
                replaced = F.transform(
                    ids,
                    lambda token, i: F.when(tags[i] == "L", min_rank).otherwise(token),
                )
                return F.filter(replaced, lambda _, i: tags[i] != "R")

            # Regex matches cannot overlap, which handles runs of the same token: xxxx- becomes LRLR-.
            markers = F.array_join(
                F.transform(
                    ranks, lambda rank: F.when(rank == min_rank, "x").otherwise("-")
                ),
                "",
            )
            merged_ids = bind(
                F.split(F.regexp_replace(markers, "x.", "LR"), ""), merge_pairs
            )
            return F.struct(
                F.when(min_rank.isNull(), ids).otherwise(merged_ids).alias("ids"),
                min_rank.isNull().alias("done"),
            )

        pair_ranks = F.transform(
            ids,
            lambda token, i: self._rank(
                token.cast("long"), F.get(ids, i + 1), rank_maps
            ),
        )
        return bind(
            pair_ranks,
            lambda ranks: bind(
                F.array_min(ranks), lambda min_rank: merge_step(ranks, min_rank)
            ),
        )

    @property
    def _n_buckets(self) -> int:
        return 2 ** (self.size // _MERGES_PER_BUCKET).bit_length() - 1

    @cached_property
    def _rank_maps(self) -> list[dict[int, int]]:
        """Merge ranks keyed by token ID pair, bucketed into small maps because Spark map lookups are linear scans."""
        buckets = [{} for _ in range(self._n_buckets)]
        for token, rank in self.ranks.items():
            if len(token) > 1:
                left, right = self._last_merge(token)
                pair_key = self.ranks[left] * (self.size + 1) + self.ranks[right]
                buckets[pair_key % len(buckets)][pair_key] = rank
        return buckets

    def _last_merge(self, token: bytes) -> list[bytes]:
        """Recover the two tokens that merge into ``token``, since rank files do not store them."""
        parts = [bytes([value]) for value in token]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            idx = ranks.index(min(ranks))
            if ranks[idx] == math.inf:
                raise ValueError(f"No sequence of merges leads to the token {token!r}")
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


def concatenate_pieces(ids: Column, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate ``pieces[id]`` for each ID in linear time. An ID without a piece raises an error."""
    encoded_pieces = [
        None if piece is None else base64.b64encode(piece).decode() for piece in pieces
    ]
    # concat_ws only accepts strings. Casts between string and binary preserve the bytes, even for invalid UTF-8.
    lookup_table = _large_literal(encoded_pieces, "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error("A token ID is not in the vocabulary")
    parts = F.transform(
        ids, lambda token: F.coalesce(F.get(lookup_table, token), unknown_id_error)
    )
    return F.when(ids.isNotNull(), F.concat_ws("", parts).cast("binary"))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with token ``ids``. Use ``Vocabulary.decode`` to recover the bytes.

    Each match of ``SPLIT_PATTERN`` is encoded separately, and there are no special tokens. Null or empty text yields
    no IDs, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so duplicates get the same IDs.
    ``dictionary_bytes`` limits the size of the broadcast words, whose IDs need at most four times that in addition;
    it does not affect the result.
    """
    utf8_bytes = F.make_valid_utf8(text_or_empty()).cast("binary").alias("data")
    frequent_words = _get_frequent_words(
        documents.select(utf8_bytes), vocabulary.seams, dictionary_bytes
    )
    word_ids = bind(
        F.col("merges"), lambda merges: vocabulary.encode_word(F.col("word"), merges)
    )
    dictionary = _broadcast_compressed(
        vocabulary.with_merges(frequent_words).select("word", word_ids.alias("ids"))
    )

    texts = stash_columns(documents, utf8_bytes, without="text")
    schema = (
        texts.drop("data")
        .withColumn("segments", F.lit(None).cast(_SEGMENTS_TYPE))
        .schema
    )
    segmented = texts.mapInArrow(
        partial(_look_up_words, seams=vocabulary.seams, dictionary=dictionary), schema
    )

    def encode_segment(segment: Column, merges: Column) -> Column:
        word = segment["rare_word"]
        return F.when(word.isNull(), segment["ids"]).otherwise(
            vocabulary.encode_word(word, merges)
        )

    segment_ids = bind(
        F.col("merges"),
        lambda merges: F.transform(
            "segments", lambda segment: encode_segment(segment, merges)
        ),
    )
    encoded = (
        vocabulary.with_merges(segmented)
        .withColumn("tokens", F.flatten(segment_ids))
        .drop("merges", "segments")
    )
    return restore_columns(
        encoded.select("*", evaluate_once(ids=F.col("tokens"))), "ids"
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without ``concat``, which has much higher per-call overhead inside a lambda."""
    return F.flatten(F.array(*arrays))


def _get_frequent_words(
    texts: DataFrame, seams: np.ndarray, max_bytes: int
) -> DataFrame:
    """Select repeated words by descending frequency bucket, taking as many whole buckets as fit in ``max_bytes``."""
    word_levels = stage_checkpoint(
        texts.mapInArrow(
            partial(_count_words, seams=seams), "word binary, occurrences long"
        )
        .groupBy("word")
        .agg(F.floor(4 * F.log2(F.sum("occurrences"))).alias("level"))
        .filter(F.col("level") > 0)
    )
    level_stats = (
        word_levels.groupBy("level")
        .agg(F.sum(F.octet_length("word") + 8), F.count("*"))
        .collect()
    )
    selected_levels, n_words = [], 0
    for level, level_bytes, level_words in sorted(level_stats, reverse=True):
        max_bytes -= level_bytes
        if max_bytes >= 0:
            selected_levels.append(level)
            n_words += level_words
    words = word_levels.filter(F.col("level").isin(selected_levels)).select("word")
    return words.repartition(
        compute_task_count(texts.sparkSession, n_words, _FOLDS_PER_TASK)
    )


def _broadcast_compressed(df: DataFrame) -> Broadcast:
    """Broadcast a small DataFrame as raw Parquet bytes, which are decoded only on the executors."""
    spark = df.sparkSession
    with scratch_folder(spark, "dictionary") as folder:
        stage_table(df, f"{folder}/words")
        files = (
            spark.read.format("binaryFile").load(f"{folder}/words").select("content")
        )
        return spark.sparkContext.broadcast(
            [file.content for file in files.toLocalIterator()]
        )


def _count_words(
    batches: Iterable[pa.RecordBatch], seams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        words, occurrences = (
            split_words(batch["data"], seams).flatten().value_counts().flatten()
        )
        yield pa.record_batch(
            {"word": words.cast(pa.binary()), "occurrences": occurrences}
        )


def _look_up_words(
    batches: Iterable[pa.RecordBatch], seams: np.ndarray, dictionary: Broadcast
) -> Iterator[pa.RecordBatch]:
    table = pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(file)).read(use_threads=False)
        for file in dictionary.value
    )
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        yield batch.drop_columns("data").append_column(
            "segments", _build_segments(split_words(batch["data"], seams), table)
        )
    # Spark reuses this Python worker, so release the memory that Arrow's pool would otherwise retain.
    del table
    pa.default_memory_pool().release_unused()


def _build_segments(
    split_texts: pa.LargeListArray, dictionary: pa.Table
) -> pa.ListArray:
    """Split each text into segment pairs: the IDs of a run of known words, then a rare word or an empty end segment."""
    word_lists = split_texts.cast(pa.list_(pa.binary()))
    words = word_lists.flatten()
    text_ends = word_lists.offsets.to_numpy()[1:]
    # Hash only the dictionary entries that this batch uses, and look up each distinct word only once.
    dict_encoded = words.dictionary_encode()
    used_entries = dictionary.filter(
        pc.is_in(dictionary["word"], value_set=dict_encoded.dictionary)
    )
    entry_indices = pc.index_in(
        dict_encoded.dictionary, value_set=used_entries["word"].combine_chunks()
    )
    word_ids = (
        used_entries["ids"]
        .combine_chunks()
        .take(entry_indices)
        .take(dict_encoded.indices)
    )
    id_offsets = sizes_to_offsets(word_ids.value_lengths().fill_null(0).to_numpy())

    run_ends = np.concatenate(
        [text_ends, np.flatnonzero(word_ids.is_null().to_numpy(zero_copy_only=False))]
    )
    order = run_ends.argsort(kind="stable")
    run_ends = run_ends[order]
    is_text_end = order < len(text_ends)
    run_ends = run_ends.repeat(2)
    is_rare_word = np.column_stack([np.zeros_like(is_text_end), ~is_text_end]).ravel()
    id_runs = pa.ListArray.from_arrays(
        id_offsets[np.append(0, run_ends)], word_ids.flatten()
    )
    segments = pa.StructArray.from_arrays(
        [id_runs, words.take(pa.array(run_ends, mask=~is_rare_word))],
        ["ids", "rare_word"],
    )
    return pa.ListArray.from_arrays(
        2 * np.append(0, np.flatnonzero(is_text_end) + 1), segments
    )
