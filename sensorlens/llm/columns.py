"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents, even when IDs are null or duplicated.
DOCUMENT_KEY = ("doc_order", "text_hash")

_STASH_PREFIX = "input:"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("data")


def document_key() -> list[Column]:
    """Return the expressions for the ``DOCUMENT_KEY`` columns, which are never null."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("doc_order"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_hash"),
    ]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once. A higher-order function would otherwise do so per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def stash_columns(
    df: DataFrame, *working_cols: Column | str, without: str | None = None
) -> DataFrame:
    """Select ``working_cols``, and keep the input columns under escaped, prefixed aliases to avoid name collisions."""
    input_cols = {
        name: F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name != without
    }
    return df.select(
        *(
            input_cols[name].alias(_STASH_PREFIX + quote(name).replace(".", "%2E"))
            for name in input_cols
        ),
        *working_cols,
    )


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the stashed columns' original names and append ``result_cols``, which replace any of the same name."""
    original_names = {
        alias: unquote(alias.removeprefix(_STASH_PREFIX))
        for alias in df.columns
        if alias.startswith(_STASH_PREFIX)
    }
    restored_cols = [
        F.col(alias).alias(name)
        for alias, name in original_names.items()
        if name.lower() not in result_cols
    ]
    return df.select(*restored_cols, *result_cols)
