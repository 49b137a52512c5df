"""Helpers for combining and removing byte spans of a text, stored as arrays of half-open [start, end) intervals."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.columns import evaluate_once
from sensorlens.llm.columns import DOCUMENT_KEY, bind, restore_columns

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def collect_spans_by_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect the distinct (start, end) spans of each document. The array size is bounded by the text length."""
    return df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )


def subtract_spans(spans: Column, exclusions: Column) -> Column:
    """Subtract disjoint ``exclusions`` from the disjoint ``spans`` containing them. Output is sorted; null counts as empty."""
    spans, exclusions = (
        F.coalesce(column, F.array().cast(SPANS_TYPE)) for column in (spans, exclusions)
    )
    starts = F.sort_array(F.concat(spans["start"], exclusions["end"]))
    ends = F.sort_array(F.concat(spans["end"], exclusions["start"]))
    return F.filter(
        F.zip_with(starts, ends, span),
        lambda interval: interval["start"] < interval["end"],
    )


def extend_and_merge_spans(spans: Column, extra_bytes: int) -> Column:
    """Extend the ends of sorted, disjoint spans by ``extra_bytes``, and merge those that then touch or overlap."""

    def merge_intervals(intervals: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(intervals, index)["start"]
                > F.get(intervals, index - 1)["end"] + extra_bytes,
                F.lit(True),
            )

        first_spans = F.filter(intervals, lambda _, index: has_gap_before(index))
        last_spans = F.filter(intervals, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"] + extra_bytes),
        )

    return bind(spans, merge_intervals)


def remove_spans(documents: DataFrame, spans: Column) -> DataFrame:
    """Remove sorted, disjoint spans from the ``data`` column of documents prepared with ``stash_columns``. Adds:

    - ``spans``, ``n_bytes`` and ``n_removed``;
    - ``kept_bytes``: the exact remaining bytes, which are not valid UTF-8 if a span boundary splits a character;
    - ``kept_text``: the remaining bytes decoded as text, with partial characters dropped.
    """
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, interval: acc + interval["end"] - interval["start"],
    )
    output_columns = {
        "n_bytes": F.octet_length("data").cast("long"),
        "n_removed": n_removed,
        "kept_bytes": F.arrow_udf(_kept_bytes, "binary")("data", "spans"),
        "kept_text": F.arrow_udf(_kept_text, "string")("data", "spans"),
    }
    return restore_columns(
        documents.select("*", evaluate_once(spans=spans)).withColumns(output_columns),
        "spans",
        *output_columns,
    )


def _iter_kept_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts, spans):
        data, intervals = text.as_py(), removed_spans.as_py()
        starts, ends = [0, *(interval["end"] for interval in intervals)], [
            *(interval["start"] for interval in intervals),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(starts, ends)]


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_kept_segments(texts, spans)), pa.binary(), size=len(texts)
    )


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded_texts = (
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_kept_segments(texts, spans)
    )
    return pa.array(decoded_texts, pa.string(), size=len(texts))
