"""Quality filtering based on text statistics, using fixed base rules and a learned decision list.

Statistics and rules are evaluated with built-in expressions in a single scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.columns import (
    WORD_PATTERN,
    bind,
    stash_columns,
    restore_columns,
    text_or_empty,
)
from sensorlens.llm.decision_lists import DecisionList, learn_decision_list

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules in addition to ``n_words``, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def add_text_statistics(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIOS`` and ``base_failed``. Counts and ratios are zero for a null or empty text.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` the characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by any eight-word window that occurs more than once, including its
      first occurrence. ``stutter_share`` is the fraction of words that equal the previous word.
    - ``base_failed`` is true if there are fewer than 20 words, or over 30 percent of them are in repeated windows.
    """
    text = F.col("text")
    counts = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
        lambda words: _text_counts(text, words),
    )
    ratios = {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    stats_df = (
        stash_columns(documents, text_or_empty().alias("text"))
        .select("*", F.inline(counts))
        .select("*", "marks.*", "lines.*", "repeats.*")
        .withColumns(ratios)
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        )
    )
    return restore_columns(stats_df, *COUNT_COLUMNS, *RATIOS, "base_failed")


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from the labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``, which is 0 for a bad document. Labels with a null in either column
    are ignored, duplicates are dropped, and a document with conflicting labels counts in both classes. The rules
    are fitted on at most ``max_examples`` labelled documents, sampled by a hash of the ID.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col("quality") == 0).alias("bad"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "bad")
        .limit(max_examples)
    )
    examples = (
        add_text_statistics(
            documents.select("doc_id", "text").join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )
        .filter(~F.col("base_failed"))
        .select(*FEATURES, "bad", "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "bad", *FEATURES)
        .limit(max_examples)
        .collect()
    )
    return learn_decision_list(
        FEATURES,
        [row[: len(FEATURES)] for row in examples],
        [row.bad for row in examples],
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``rejected_by`` (the first matching learned rule, or null) and ``kept``.

    A document is kept unless it fails the base rules or matches a learned rule. Each row is evaluated on its text
    alone, so duplicate rows and null IDs get no special handling.
    """
    evaluated_df = add_text_statistics(documents).withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _text_counts(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase letters and spaces once, so that the three regex counts scan a much shorter string.
    marks = F.regexp_replace(text, "[a-z ]+", "")
    return F.struct(
        *_as_long_columns(
            n_words=F.size(words), word_chars=F.length(F.array_join(words, ""))
        ),
        bind(marks, _mark_counts).alias("marks"),
        bind(lines, _line_counts).alias("lines"),
        bind(F.transform(words, lambda word: F.xxhash64(word)), _repeat_counts).alias(
            "repeats"
        ),
    )


def _mark_counts(marks: Column) -> Column:
    patterns = {
        "n_symbols": SYMBOL_PATTERN,
        "n_capitals": r"\p{Lu}",
        "n_digits": "[0-9]",
    }
    return F.struct(
        *_as_long_columns(
            **{
                name: F.regexp_count(marks, F.lit(pattern))
                for name, pattern in patterns.items()
            }
        )
    )


def _line_counts(lines: Column) -> Column:
    return F.struct(
        *_as_long_columns(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        )
    )


def _repeat_counts(hashes: Column) -> Column:
    first_words = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
    )
    window_hashes = F.transform(
        first_words,
        lambda first, index: F.xxhash64(
            first, *(hashes[index + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )
    consecutive_repeats = F.filter(
        hashes, lambda word, index: word == F.get(hashes, index - 1)
    )
    return F.struct(
        *_as_long_columns(
            n_repeat_words=bind(window_hashes, _count_repeated_window_words),
            n_stutters=F.size(consecutive_repeats),
        )
    )


def _count_repeated_window_words(window_hashes: Column) -> Column:
    """Count the words in repeated windows. Sorting makes duplicates adjacent, keeping the cost near linear on long texts."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    indexed_windows = F.transform(
        window_hashes,
        lambda window, index: F.struct(window.alias("hash"), index.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
    return F.when(all_distinct, 0).otherwise(
        bind(
            bind(F.sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        )
    )


def _as_long_columns(**counts: Column) -> list[Column]:
    return [count.cast("long").alias(name) for name, count in counts.items()]
